WITH y AS (
  SELECT s.category_name, year(o.order_ts) AS order_year,
         sum(l.order_qty * l.unit_price * (1 - l.unit_price_discount)) AS net
  FROM current_orders o
  JOIN unique_lines l ON l.order_id = o.order_id
  LEFT JOIN product p ON p.product_id = l.product_id
  LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
  WHERE l.unit_price IS NOT NULL
  GROUP BY 1, 2)
SELECT a.category_name, CAST(a.order_year AS INTEGER) AS order_year, CAST(a.net AS DOUBLE) AS net_revenue,
       CAST(b.net AS DOUBLE) AS previous_year_revenue,
       100 * CAST(a.net - b.net AS DOUBLE) / CAST(nullif(b.net, 0) AS DOUBLE) AS growth_pct
FROM y a LEFT JOIN y b ON a.category_name IS NOT DISTINCT FROM b.category_name AND b.order_year = a.order_year - 1
