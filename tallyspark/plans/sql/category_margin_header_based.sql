SELECT strftime(o.order_ts, '%Y-%m') AS order_month, s.category_name,
       CAST(sum(o.total_due - round(l.order_qty * p.standard_cost, 0)) AS DOUBLE)
         / CAST(nullif(sum(o.total_due), 0) AS DOUBLE) AS gross_profit_margin
FROM current_orders o
LEFT JOIN unique_lines l ON l.order_id = o.order_id
LEFT JOIN product p ON p.product_id = l.product_id
LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
GROUP BY 1, 2
