SELECT strftime(order_ts, '%Y-%m') AS order_month, CAST(count(*) AS BIGINT) AS orders,
       CAST(avg(total_due) AS DOUBLE) AS avg_order_value, CAST(min(total_due) AS DOUBLE) AS min_order_value,
       CAST(max(total_due) AS DOUBLE) AS max_order_value
FROM current_orders WHERE total_due IS NOT NULL GROUP BY 1
