WITH per AS (
  SELECT s.category_name, year(o.order_ts) AS order_year, l.product_id,
         sum(l.order_qty * l.unit_price * (1 - l.unit_price_discount)) AS net, sum(l.order_qty) AS units
  FROM current_orders o
  JOIN unique_lines l ON l.order_id = o.order_id
  LEFT JOIN product p ON p.product_id = l.product_id
  LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
  WHERE l.unit_price IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY category_name, order_year ORDER BY net DESC, product_id) AS rk FROM per)
SELECT category_name, CAST(order_year AS INTEGER) AS order_year, CAST(rk AS INTEGER) AS rank, product_id,
       CAST(net AS DOUBLE) AS net_revenue, CAST(units AS BIGINT) AS units
FROM r WHERE rk <= 10
