SELECT sc.category_name, s.location_id, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(sum(s.quantity * p.standard_cost) AS DOUBLE) AS cost_value,
       CAST(sum(s.quantity * p.list_price) AS DOUBLE) AS list_value,
       CAST(count(DISTINCT s.product_id) AS BIGINT) AS products
FROM stock_level s JOIN product p ON p.product_id = s.product_id
LEFT JOIN product_subcategory sc ON sc.subcategory_id = p.subcategory_id
GROUP BY 1, 2
