WITH o AS (SELECT * FROM current_orders WHERE status <> 6),
m AS (SELECT DISTINCT date_trunc('month', order_ts) + INTERVAL 1 MONTH AS e FROM o),
v AS (
  SELECT m.e,
         (SELECT sum(total_due) FROM o WHERE order_ts >= m.e - INTERVAL 90 DAY AND order_ts < m.e) AS sales_90d,
         (SELECT sum(total_due) FROM o WHERE order_ts < m.e AND due_ts >= m.e) AS receivables
  FROM m)
SELECT strftime(e - INTERVAL 1 MONTH, '%Y-%m') AS order_month, CAST(sales_90d AS DOUBLE) AS sales_90d,
       CAST(receivables AS DOUBLE) AS receivables,
       CAST(receivables AS DOUBLE) / CAST(nullif(sales_90d, 0) AS DOUBLE) * 90 AS dso
FROM v
