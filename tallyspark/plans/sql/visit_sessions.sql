WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
starts AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTES, true) AS starts FROM e),
visits AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS visit FROM starts)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS purchase_value
FROM visits GROUP BY user_id, visit
