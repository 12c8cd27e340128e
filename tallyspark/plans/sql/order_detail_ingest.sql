SELECT * FROM unique_lines
WHERE order_qty > 0 AND unit_price IS NOT NULL
  AND order_id IN (SELECT order_id FROM order_header)
  AND product_id IN (SELECT product_id FROM product)
