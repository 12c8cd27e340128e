SELECT s.category_name, strftime(o.order_ts, '%Y-%m') AS order_month,
       CAST(sum(l.order_qty) AS BIGINT) AS units,
       CAST(sum(l.order_qty * p.list_price) AS DOUBLE) AS list_value,
       CAST(sum(l.order_qty * l.unit_price) AS DOUBLE) AS gross_revenue,
       CAST(sum(l.order_qty * l.unit_price * (1 - l.unit_price_discount)) AS DOUBLE) AS net_revenue,
       100.0 * CAST(sum(l.order_qty * l.unit_price * (1 - l.unit_price_discount)) AS DOUBLE)
             / NULLIF(CAST(sum(l.order_qty * p.list_price) AS DOUBLE), 0) AS realization_pct
FROM current_orders o
JOIN unique_lines l ON l.order_id = o.order_id
JOIN product p ON p.product_id = l.product_id AND p.list_price > 0
LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
WHERE l.unit_price IS NOT NULL
GROUP BY 1, 2
