WITH returns AS (SELECT DISTINCT ON (settlement_id) detail_id, reason, return_qty FROM order_settlement WHERE return_qty IS NOT NULL)
SELECT s.category_name, r.reason, CAST(sum(r.return_qty) AS BIGINT) AS returned_units,
       sum(r.return_qty * CAST(l.unit_price AS DOUBLE) * (1 - CAST(l.unit_price_discount AS DOUBLE))) AS lost_revenue
FROM returns r JOIN unique_lines l ON l.detail_id = r.detail_id
LEFT JOIN product p ON p.product_id = l.product_id LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
WHERE l.order_id IN (SELECT order_id FROM order_header)
GROUP BY s.category_name, r.reason
