SELECT s.product_id FROM stock_level s JOIN product p ON p.product_id = s.product_id
WHERE s.quantity > p.safety_stock_level
