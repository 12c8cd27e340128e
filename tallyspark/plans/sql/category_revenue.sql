SELECT s.category_name, strftime(o.order_ts, '%Y-%m') AS order_month,
       CAST(sum(l.order_qty * l.unit_price) AS DOUBLE) AS revenue
FROM current_orders o
LEFT JOIN unique_lines l ON l.order_id = o.order_id
LEFT JOIN product p ON p.product_id = l.product_id
LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
GROUP BY 1, 2
