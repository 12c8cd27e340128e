-- Effects are summed as decimals, so that exact halves round away from zero.
WITH s AS (SELECT date_trunc('quarter', o.order_ts) AS q, u.product_id, sum(u.order_qty) AS units,
                  CAST(sum(u.order_qty * u.unit_price * (1 - u.unit_price_discount)) AS DOUBLE) AS revenue
           FROM current_orders o JOIN unique_lines u ON u.order_id = o.order_id WHERE u.unit_price IS NOT NULL GROUP BY ALL),
before AS (SELECT q + INTERVAL 1 YEAR AS q, product_id, units, revenue FROM s),
j AS (SELECT q, product_id, coalesce(s.units, 0) AS u1, coalesce(s.revenue, 0) AS r1, coalesce(b.units, 0) AS u0, coalesce(b.revenue, 0) AS r0
      FROM s FULL JOIN before b USING (q, product_id)
      WHERE q IN (SELECT q FROM s) AND q IN (SELECT q FROM before)),
e AS (SELECT *, u0 > 0 AND u1 > 0 AS paired, r0 / nullif(u0, 0) AS old_price FROM j)
SELECT year(q) || '-Q' || quarter(q) AS order_quarter, category_name, sum(r1) AS revenue, sum(r0) AS prior_revenue,
       round(sum(CAST(CASE WHEN paired THEN (u1 - u0) * old_price ELSE 0 END AS DECIMAL(28,10))), 4) AS volume_effect,
       round(sum(CAST(CASE WHEN paired THEN r1 - u1 * old_price ELSE 0 END AS DECIMAL(28,10))), 4) AS price_effect,
       round(sum(CAST(CASE WHEN paired THEN 0 ELSE r1 END AS DECIMAL(28,10))), 4) AS new_effect,
       round(sum(CAST(CASE WHEN paired THEN 0 ELSE -r0 END AS DECIMAL(28,10))), 4) AS dropped_effect
FROM e LEFT JOIN product p USING (product_id) LEFT JOIN product_subcategory c ON c.subcategory_id = p.subcategory_id
GROUP BY q, category_name
