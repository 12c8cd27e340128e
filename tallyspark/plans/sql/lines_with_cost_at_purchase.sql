SELECT l.detail_id, l.order_id, l.carrier_tracking_number, l.order_qty, l.product_id, l.special_offer_id,
       l.unit_price, l.unit_price_discount, l.modified_ts, h.standard_cost AS standard_cost_at_purchase
FROM current_orders o
LEFT JOIN unique_lines l ON l.order_id = o.order_id
LEFT JOIN cost_history h ON h.product_id = l.product_id AND o.order_ts >= h.start_ts
                         AND (h.end_ts IS NULL OR o.order_ts <= h.end_ts)
