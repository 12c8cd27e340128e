SELECT p.product_id, p.sell_end_ts, p.discontinued_ts, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(l.order_qty) AS BIGINT) AS units,
       CAST(sum(l.order_qty * l.unit_price * (1 - l.unit_price_discount)) AS DOUBLE) AS net_revenue,
       max(o.order_ts) AS last_order_ts
FROM current_orders o
JOIN unique_lines l ON l.order_id = o.order_id
JOIN product p ON p.product_id = l.product_id
WHERE l.unit_price IS NOT NULL AND (o.order_ts > p.sell_end_ts OR o.order_ts > p.discontinued_ts)
GROUP BY 1, 2, 3
