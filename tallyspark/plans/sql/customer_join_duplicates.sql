SELECT o.order_id, o.customer_id, i.customer_id AS individual_customer_id, sc.customer_id AS store_customer_id,
       CASE WHEN i.customer_id IS NOT NULL THEN 'individual' WHEN sc.customer_id IS NOT NULL THEN 'store' ELSE 'unknown' END AS customer_type,
       CAST(count(*) AS BIGINT) AS dup_count
FROM current_orders o
LEFT JOIN individual i ON i.customer_id = o.customer_id
LEFT JOIN store_contact sc ON sc.customer_id = o.customer_id
GROUP BY ALL
