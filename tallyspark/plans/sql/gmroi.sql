WITH costed AS (
  SELECT l.product_id, l.order_qty * (l.unit_price - h.standard_cost) AS profit
  FROM current_orders o
  JOIN unique_lines l ON l.order_id = o.order_id
  JOIN cost_history h ON h.product_id = l.product_id AND o.order_ts >= h.start_ts
                      AND (h.end_ts IS NULL OR o.order_ts <= h.end_ts)
  WHERE l.unit_price IS NOT NULL),
cat AS (SELECT p.product_id, p.standard_cost, s.category_name FROM product p
        LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id),
gp AS (SELECT cat.category_name, sum(c.profit) AS gross_profit FROM costed c LEFT JOIN cat ON cat.product_id = c.product_id GROUP BY 1),
inv AS (SELECT cat.category_name, sum(s.quantity * cat.standard_cost) AS inventory_cost
        FROM stock_level s LEFT JOIN cat ON cat.product_id = s.product_id GROUP BY 1),
j AS (SELECT coalesce(gp.category_name, inv.category_name) AS category_name,
             coalesce(gp.gross_profit, 0) AS gross_profit, coalesce(inv.inventory_cost, 0) AS inventory_cost
      FROM gp FULL JOIN inv ON gp.category_name IS NOT DISTINCT FROM inv.category_name)
SELECT category_name, CAST(gross_profit AS DOUBLE) AS gross_profit, CAST(inventory_cost AS DOUBLE) AS inventory_cost,
       CAST(gross_profit AS DOUBLE) / CAST(nullif(inventory_cost, 0) AS DOUBLE) AS gmroi
FROM j
