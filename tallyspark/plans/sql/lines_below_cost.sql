SELECT l.detail_id, l.order_id, l.product_id,
       CAST(l.unit_price * (1 - l.unit_price_discount) AS DOUBLE) AS net_unit_price,
       CAST(h.standard_cost AS DOUBLE) AS standard_cost,
       CAST(l.order_qty * (h.standard_cost - l.unit_price * (1 - l.unit_price_discount)) AS DOUBLE) AS loss
FROM current_orders o
JOIN unique_lines l ON l.order_id = o.order_id
JOIN cost_history h ON h.product_id = l.product_id AND o.order_ts >= h.start_ts
                    AND (h.end_ts IS NULL OR o.order_ts <= h.end_ts)
WHERE l.unit_price IS NOT NULL AND l.unit_price * (1 - l.unit_price_discount) < h.standard_cost
