WITH typed AS (
  SELECT o.*, CASE WHEN o.customer_id IN (SELECT customer_id FROM individual) THEN 'individual'
                   WHEN o.customer_id IN (SELECT customer_id FROM store_contact) THEN 'store'
                   ELSE 'unknown' END AS customer_type
  FROM current_orders o)
SELECT customer_type, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total_due) AS DOUBLE) AS sales
FROM typed GROUP BY 1
