SELECT o.customer_id, sc.customer_id AS store_customer_id, CAST(round(sum(o.total_due), 0) AS DOUBLE) AS sales
FROM current_orders o LEFT JOIN store_contact sc ON sc.customer_id = o.customer_id
GROUP BY 1, 2
