WITH costed AS (
  SELECT o.order_ts, l.product_id, l.order_qty, l.unit_price, h.standard_cost
  FROM current_orders o
  JOIN unique_lines l ON l.order_id = o.order_id
  JOIN cost_history h ON h.product_id = l.product_id AND o.order_ts >= h.start_ts
                      AND (h.end_ts IS NULL OR o.order_ts <= h.end_ts)
  WHERE l.unit_price IS NOT NULL)
SELECT strftime(c.order_ts, '%Y-%m') AS order_month, s.category_name,
       CAST(sum(c.order_qty * c.unit_price) AS DOUBLE) AS revenue,
       CAST(sum(c.order_qty * c.standard_cost) AS DOUBLE) AS cogs,
       CAST(sum(c.order_qty * c.unit_price) - sum(c.order_qty * c.standard_cost) AS DOUBLE)
         / CAST(nullif(sum(c.order_qty * c.unit_price), 0) AS DOUBLE) AS gross_profit_margin
FROM costed c
LEFT JOIN product p ON p.product_id = c.product_id
LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
GROUP BY 1, 2
