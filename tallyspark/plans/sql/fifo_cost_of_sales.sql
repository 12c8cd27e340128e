WITH lots AS (
  SELECT product_id, unit_price, units,
         sum(units) OVER (PARTITION BY product_id ORDER BY received_ts, purchase_detail_id) AS last_unit
  FROM (SELECT DISTINCT purchase_detail_id, product_id, received_ts, unit_price, received_qty - coalesce(rejected_qty, 0) AS units
        FROM purchase_order WHERE received_ts IS NOT NULL AND received_qty IS NOT NULL)
  WHERE units > 0),
sales AS (
  SELECT l.detail_id, l.order_id, l.product_id, l.order_qty AS units,
         sum(l.order_qty) OVER (PARTITION BY l.product_id ORDER BY o.order_ts, l.detail_id) AS last_unit
  FROM unique_lines l JOIN current_orders o ON o.order_id = l.order_id
  WHERE o.status <> 6 AND l.order_qty > 0),
shared AS (
  SELECT s.detail_id, least(s.last_unit, r.last_unit) - greatest(s.last_unit - s.units, r.last_unit - r.units) AS units, r.unit_price
  FROM sales s JOIN lots r ON r.product_id = s.product_id AND r.last_unit > s.last_unit - s.units AND r.last_unit - r.units < s.last_unit),
costs AS (SELECT detail_id, sum(units) AS units, sum(units * unit_price) AS cost FROM shared GROUP BY 1)
SELECT s.detail_id, s.order_id, s.product_id, CAST(s.units AS BIGINT) AS units,
       CAST(coalesce(c.cost, 0) AS DECIMAL(19,4)) AS fifo_cost, CAST(s.units - coalesce(c.units, 0) AS BIGINT) AS uncosted_units
FROM sales s LEFT JOIN costs c ON c.detail_id = s.detail_id
