WITH base AS (
  SELECT s.category_name, year(o.order_ts) AS y, l.order_qty * l.unit_price * (1 - l.unit_price_discount) AS net
  FROM current_orders o
  JOIN unique_lines l ON l.order_id = o.order_id
  LEFT JOIN product p ON p.product_id = l.product_id
  LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
  WHERE l.unit_price IS NOT NULL)
SELECT category_name,
       CAST(sum(net) FILTER (WHERE y = 2021) AS DOUBLE) AS y2021,
       CAST(sum(net) FILTER (WHERE y = 2022) AS DOUBLE) AS y2022,
       CAST(sum(net) FILTER (WHERE y = 2023) AS DOUBLE) AS y2023,
       CAST(sum(net) FILTER (WHERE y = 2024) AS DOUBLE) AS y2024,
       CAST(sum(net) FILTER (WHERE y = 2025) AS DOUBLE) AS y2025
FROM base GROUP BY 1
