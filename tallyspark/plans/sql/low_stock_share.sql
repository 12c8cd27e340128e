WITH per AS (
  SELECT p.product_id, p.safety_stock_level, coalesce((SELECT sum(quantity) FROM stock_level s WHERE s.product_id = p.product_id), 0) AS stock
  FROM product p)
SELECT CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE stock < safety_stock_level) AS BIGINT) AS low_stock_products,
       100.0 * count(*) FILTER (WHERE stock < safety_stock_level) / count(*) AS low_stock_pct
FROM per
