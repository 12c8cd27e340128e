WITH n AS (SELECT product_id, start_ts, end_ts, lead(start_ts) OVER (PARTITION BY product_id ORDER BY start_ts) AS next_start_ts
           FROM cost_history)
SELECT product_id, start_ts, end_ts, next_start_ts,
       CASE WHEN end_ts IS NULL OR end_ts >= next_start_ts THEN 'overlap' ELSE 'gap' END AS issue
FROM n
WHERE next_start_ts IS NOT NULL
  AND (end_ts IS NULL OR end_ts >= next_start_ts
       OR date_diff('day', CAST(end_ts AS DATE), CAST(next_start_ts AS DATE)) > 1)
