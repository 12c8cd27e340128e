SELECT 'orders_with_customer_type' AS extract_name, CAST(count(*) AS BIGINT) AS rows FROM current_orders
UNION ALL
SELECT 'lines_with_cost_at_purchase', CAST(count(*) AS BIGINT)
FROM current_orders o
LEFT JOIN unique_lines l ON l.order_id = o.order_id
LEFT JOIN cost_history h ON h.product_id = l.product_id AND o.order_ts >= h.start_ts
                         AND (h.end_ts IS NULL OR o.order_ts <= h.end_ts)
UNION ALL SELECT 'product_dimension', CAST(count(*) AS BIGINT) FROM product
UNION ALL SELECT 'product_offers', CAST(sum(len(product_ids)) AS BIGINT) FROM special_offer
UNION ALL SELECT 'inventory_extract', CAST(count(*) AS BIGINT) FROM stock_level
