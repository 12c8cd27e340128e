SELECT p.product_id, p.product_name, p.product_number, p.safety_stock_level AS safety_stock, p.standard_cost,
       p.list_price, p.size, p.sell_start_ts, p.sell_end_ts, p.discontinued_ts,
       s.category_id, s.category_name, s.subcategory_id, s.subcategory_name
FROM product p LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
