SELECT o.*,
       CASE WHEN o.customer_id IN (SELECT customer_id FROM individual) THEN 'individual'
            WHEN o.customer_id IN (SELECT customer_id FROM store_contact) THEN 'store'
            ELSE 'unknown' END AS customer_type
FROM current_orders o
