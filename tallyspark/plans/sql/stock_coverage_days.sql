WITH d AS (SELECT l.product_id, sum(l.order_qty) AS units
           FROM current_orders o JOIN unique_lines l ON l.order_id = o.order_id
           WHERE o.order_ts >= TIMESTAMP '2025-04-02' AND o.order_ts < TIMESTAMP '2025-07-01' AND o.status <> 6
           GROUP BY 1),
t AS (SELECT p.product_id,
             coalesce((SELECT sum(quantity) FROM stock_level s WHERE s.product_id = p.product_id), 0) AS total_stock,
             coalesce(d.units, 0) AS units_90d
      FROM product p LEFT JOIN d ON d.product_id = p.product_id)
SELECT product_id, CAST(total_stock AS BIGINT) AS total_stock, CAST(units_90d AS BIGINT) AS units_90d,
       units_90d / 90.0 AS daily_demand,
       CASE WHEN units_90d / 90.0 > 0 THEN total_stock / (units_90d / 90.0) END AS coverage_days
FROM t
