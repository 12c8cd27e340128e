WITH t AS (SELECT p.*, coalesce((SELECT sum(quantity) FROM stock_level s WHERE s.product_id = p.product_id), 0) AS total_stock
           FROM product p WHERE p.finished_goods_flag AND p.sell_end_ts IS NULL)
SELECT product_id, product_name, CAST(total_stock AS BIGINT) AS total_stock, reorder_point, safety_stock_level,
       CAST(safety_stock_level - total_stock AS BIGINT) AS shortfall
FROM t WHERE total_stock <= reorder_point
