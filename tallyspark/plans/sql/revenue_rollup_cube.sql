WITH base AS (
  SELECT year(o.order_ts) AS order_year, s.category_name, t.country_code,
         l.order_qty * l.unit_price * (1 - l.unit_price_discount) AS net, l.order_qty
  FROM current_orders o
  JOIN unique_lines l ON l.order_id = o.order_id
  LEFT JOIN product p ON p.product_id = l.product_id
  LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
  LEFT JOIN territory t ON t.territory_id = o.territory_id
  WHERE l.unit_price IS NOT NULL)
SELECT CAST(1 - grouping(order_year) AS VARCHAR) || CAST(1 - grouping(category_name) AS VARCHAR)
         || CAST(1 - grouping(country_code) AS VARCHAR) AS level,
       CAST(order_year AS INTEGER) AS order_year, category_name, country_code,
       CAST(sum(net) AS DOUBLE) AS net_revenue, CAST(sum(order_qty) AS BIGINT) AS units
FROM base
GROUP BY CUBE (order_year, category_name, country_code)
