WITH lines AS (SELECT DISTINCT ON (purchase_detail_id) * FROM purchase_order WHERE status <> 3),
costs AS (
  SELECT product_id, arg_max(standard_cost, start_ts) AS standard_cost, max(start_ts) AS cost_start_ts
  FROM cost_history WHERE start_ts <= (SELECT max(order_ts) FROM lines) GROUP BY product_id),
prices AS (
  SELECT c.*, count(l.purchase_detail_id) AS purchase_lines,
         sum(l.order_qty * CAST(l.unit_price AS DOUBLE)) / nullif(sum(l.order_qty), 0) AS avg_price,
         (list(l.unit_price ORDER BY l.order_ts DESC, l.purchase_detail_id DESC) FILTER (l.purchase_detail_id IS NOT NULL))[1] AS last_price
  FROM costs c LEFT JOIN lines l ON l.product_id = c.product_id AND l.order_ts >= c.cost_start_ts GROUP BY ALL)
SELECT product_id, standard_cost, cost_start_ts, purchase_lines, avg_price,
       100 * (avg_price - CAST(standard_cost AS DOUBLE)) / nullif(CAST(standard_cost AS DOUBLE), 0) AS drift_pct, last_price
FROM prices
