WITH c AS (
  SELECT strftime(order_ts, '%Y-%m') AS order_month,
         CASE WHEN salesperson_id IS NULL THEN 'ONLINE' ELSE 'STORE' END AS channel, sum(total_due) AS amount
  FROM current_orders GROUP BY 1, 2)
SELECT order_month, channel, CAST(amount AS DOUBLE) AS amount,
       100 * CAST(amount AS DOUBLE) / CAST(nullif(sum(amount) OVER (PARTITION BY order_month), 0) AS DOUBLE) AS share_pct
FROM c
