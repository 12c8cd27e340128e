WITH costed AS (
  SELECT l.product_id, l.order_qty * h.standard_cost AS cogs
  FROM current_orders o
  JOIN unique_lines l ON l.order_id = o.order_id
  JOIN cost_history h ON h.product_id = l.product_id AND o.order_ts >= h.start_ts
                      AND (h.end_ts IS NULL OR o.order_ts <= h.end_ts)
  WHERE o.order_ts >= TIMESTAMP '2024-07-01' AND o.order_ts < TIMESTAMP '2025-07-01'),
cat AS (SELECT p.product_id, p.standard_cost, s.category_name FROM product p
        LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id),
c AS (SELECT cat.category_name, sum(costed.cogs) AS cogs FROM costed LEFT JOIN cat USING (product_id) GROUP BY 1),
s AS (SELECT cat.category_name, sum(st.quantity * cat.standard_cost) AS stock FROM stock_level st LEFT JOIN cat USING (product_id) GROUP BY 1),
j AS (SELECT coalesce(c.category_name, s.category_name) AS category_name,
             CAST(coalesce(c.cogs, 0) AS DOUBLE) AS cogs_12m, CAST(coalesce(s.stock, 0) AS DOUBLE) AS stock_cost
      FROM c FULL JOIN s ON c.category_name IS NOT DISTINCT FROM s.category_name)
SELECT category_name, cogs_12m, stock_cost, cogs_12m / nullif(stock_cost, 0) AS turnover,
       365 / nullif(cogs_12m / nullif(stock_cost, 0), 0) AS days_of_inventory
FROM j
