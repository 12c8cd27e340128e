WITH vc AS (SELECT vendor_id, unnest(contact_ids) AS contact_id FROM vendor)
SELECT o.customer_id, CAST(NULL AS BIGINT) AS individual_customer_id, o.contact_id, vc.vendor_id,
       CAST(sum(o.total_due) AS DOUBLE) AS sales
FROM current_orders o JOIN vc ON vc.contact_id = o.contact_id
WHERE o.customer_id NOT IN (SELECT customer_id FROM individual)
  AND o.contact_id IN (SELECT contact_id FROM contact)
GROUP BY 1, 3, 4
