WITH m AS (SELECT date_trunc('month', order_ts) AS ms, sum(total_due) AS total FROM current_orders GROUP BY 1),
span AS (SELECT unnest(generate_series(min(ms), max(ms), INTERVAL 1 MONTH)) AS ms FROM m),
f AS (SELECT span.ms, CASE WHEN m.ms IS NULL THEN 0 ELSE m.total END AS total FROM span LEFT JOIN m ON m.ms = span.ms)
SELECT strftime(ms, '%Y-%m') AS order_month, CAST(total AS DOUBLE) AS month_total,
       CAST(sum(total) OVER (ORDER BY ms ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_12m,
       CAST(count(*) OVER (ORDER BY ms ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS INTEGER) AS months_in_window
FROM f
