SELECT 'product' AS table_name,
       CAST(count(*) FILTER (WHERE NOT (subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT subcategory_id FROM product_subcategory))) AS BIGINT) AS loaded_rows,
       CAST(count(*) FILTER (WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT subcategory_id FROM product_subcategory)) AS BIGINT) AS rejected_rows
FROM product
UNION ALL
SELECT 'cost_history',
       CAST(count(*) FILTER (WHERE product_id IN (SELECT product_id FROM product) AND NOT coalesce(end_ts < start_ts, false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM product) OR coalesce(end_ts < start_ts, false)) AS BIGINT)
FROM cost_history
UNION ALL
SELECT 'stock_level',
       CAST(count(*) FILTER (WHERE product_id IN (SELECT product_id FROM product) AND quantity >= 0) AS BIGINT),
       CAST(count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM product) OR quantity < 0) AS BIGINT)
FROM stock_level
UNION ALL SELECT 'product_subcategory', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM product_subcategory
UNION ALL SELECT 'territory', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM territory
UNION ALL SELECT 'special_offer', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM special_offer
UNION ALL SELECT 'vendor', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM vendor
