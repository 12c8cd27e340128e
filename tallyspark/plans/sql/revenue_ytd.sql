WITH m AS (SELECT date_trunc('month', order_ts) AS ms, sum(total_due) AS total FROM current_orders GROUP BY 1)
SELECT strftime(ms, '%Y-%m') AS order_month, CAST(total AS DOUBLE) AS month_total,
       CAST(sum(total) OVER (PARTITION BY year(ms) ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd_total
FROM m
