SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_due) AS DOUBLE) AS lifetime_sales,
       CAST(sum(total_due) AS DOUBLE) / nullif(count(total_due), 0) AS avg_order_value,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       CAST(date_diff('day', CAST(min(order_ts) AS DATE), CAST(max(order_ts) AS DATE)) AS INTEGER) AS active_days
FROM current_orders WHERE status <> 6 GROUP BY 1
