SELECT strftime(order_ts, '%Y-%m') AS order_month,
       CASE WHEN salesperson_id IS NULL THEN 'ONLINE' ELSE 'STORE' END AS channel,
       CAST(round(sum(total_due), 0) AS DOUBLE) AS total_amount
FROM current_orders GROUP BY 1, 2
