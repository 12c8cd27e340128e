WITH spans AS (
  SELECT product_id, standard_cost, start_ts, lead(start_ts) OVER (PARTITION BY product_id ORDER BY start_ts) AS next_start
  FROM cost_history),
lines AS (
  SELECT o.order_ts, o.territory_id, l.order_qty, l.unit_price, h.standard_cost
  FROM current_orders o
  JOIN unique_lines l ON l.order_id = o.order_id
  LEFT JOIN spans h ON h.product_id = l.product_id AND o.order_ts >= h.start_ts
                   AND (h.next_start IS NULL OR o.order_ts < h.next_start)
  WHERE l.unit_price IS NOT NULL),
sums AS (
  SELECT t.country_code, CAST(year(c.order_ts) AS INTEGER) AS order_year, sum(c.order_qty * c.unit_price) AS revenue,
         coalesce(sum(c.order_qty * c.standard_cost), 0) AS cogs, count(*) FILTER (c.standard_cost IS NULL) AS uncosted_lines
  FROM lines c
  LEFT JOIN territory t ON t.territory_id = c.territory_id
  GROUP BY 1, 2)
SELECT country_code, order_year, CAST(revenue AS DOUBLE) AS revenue, CAST(cogs AS DOUBLE) AS cogs,
       CAST(revenue - cogs AS DOUBLE) AS gross_profit,
       CAST(revenue - cogs AS DOUBLE) / CAST(nullif(revenue, 0) AS DOUBLE) AS gross_profit_margin, uncosted_lines
FROM sums
