WITH cost AS (
  SELECT l.order_id, sum(l.order_qty * p.standard_cost) AS cost
  FROM unique_lines l JOIN product p ON p.product_id = l.product_id
  GROUP BY 1)
SELECT o.order_id, strftime(o.order_ts, '%Y-%m') AS order_month,
       CAST(o.total_due - c.cost AS DOUBLE) / CAST(nullif(o.total_due, 0) AS DOUBLE) AS gross_profit_margin
FROM current_orders o LEFT JOIN cost c ON c.order_id = o.order_id
