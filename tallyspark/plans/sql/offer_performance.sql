SELECT l.special_offer_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.order_qty) AS BIGINT) AS units,
       CAST(sum(l.order_qty * l.unit_price) AS DOUBLE) AS gross_revenue,
       CAST(sum(l.order_qty * l.unit_price * (1 - l.unit_price_discount)) AS DOUBLE) AS net_revenue,
       CAST(count(*) FILTER (WHERE so.offer_id IS NULL OR o.order_ts < so.start_ts OR o.order_ts > so.end_ts) AS BIGINT) AS off_window_lines,
       CAST(count(*) FILTER (WHERE so.offer_id IS NULL OR NOT coalesce(list_contains(so.product_ids, l.product_id), false)) AS BIGINT) AS off_list_lines
FROM current_orders o
JOIN unique_lines l ON l.order_id = o.order_id
LEFT JOIN special_offer so ON so.offer_id = l.special_offer_id
WHERE l.unit_price IS NOT NULL
GROUP BY 1
