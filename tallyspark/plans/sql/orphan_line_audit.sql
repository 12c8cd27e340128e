SELECT 'missing_order' AS issue, detail_id, order_id, product_id FROM unique_lines
WHERE order_id NOT IN (SELECT order_id FROM order_header)
UNION ALL
SELECT 'missing_product', detail_id, order_id, product_id FROM unique_lines
WHERE product_id NOT IN (SELECT product_id FROM product)
UNION ALL
SELECT 'order_without_lines', CAST(NULL AS BIGINT), order_id, CAST(NULL AS BIGINT)
FROM (SELECT DISTINCT order_id FROM order_header) h
WHERE order_id NOT IN (SELECT order_id FROM unique_lines)
