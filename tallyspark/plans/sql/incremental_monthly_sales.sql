SELECT strftime(order_ts, '%Y-%m') AS order_month,
       CAST(round(sum(total_due), 0) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS number_of_orders
FROM current_orders
GROUP BY 1
