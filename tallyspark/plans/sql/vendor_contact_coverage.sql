WITH vc AS (SELECT vendor_id, unnest(contact_ids) AS contact_id FROM vendor)
SELECT o.contact_id, vc.contact_id AS vendor_contact_id, CAST(sum(o.total_due) AS DOUBLE) AS sales
FROM current_orders o LEFT JOIN vc ON vc.contact_id = o.contact_id
GROUP BY 1, 2
