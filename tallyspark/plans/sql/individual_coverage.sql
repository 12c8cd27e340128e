SELECT o.customer_id, i.customer_id AS individual_customer_id, CAST(sum(o.total_due) AS DOUBLE) AS sales
FROM current_orders o LEFT JOIN individual i ON i.customer_id = o.customer_id
GROUP BY 1, 2
