WITH payments AS (SELECT DISTINCT settlement_id, order_id, settled_ts, amount FROM order_settlement WHERE amount IS NOT NULL),
until AS (SELECT CAST(max(settled_ts) AS DATE) AS e FROM payments),
orders AS (SELECT * FROM current_orders, until WHERE status <> 6 AND total_due > 0 AND CAST(order_ts AS DATE) <= e),
paid AS (
  SELECT order_id, min(settled_ts) AS paid_ts
  FROM (SELECT p.*, o.total_due, sum(p.amount) OVER (PARTITION BY p.order_id ORDER BY p.settled_ts) AS so_far
        FROM payments p JOIN orders o ON o.order_id = p.order_id)
  WHERE so_far >= total_due GROUP BY 1),
aged AS (
  SELECT o.online_order, p.paid_ts IS NOT NULL AS is_paid,
         greatest(date_diff('day', CAST(o.order_ts AS DATE), coalesce(CAST(p.paid_ts AS DATE), o.e)), 0) AS age
  FROM orders o LEFT JOIN paid p ON p.order_id = o.order_id),
steps AS (
  SELECT a.online_order, a.age, a.paid, (SELECT count(*) FROM aged b WHERE b.online_order = a.online_order AND b.age >= a.age) AS at_risk
  FROM (SELECT online_order, age, count(*) AS paid FROM aged WHERE is_paid GROUP BY 1, 2) a)
SELECT online_order, CAST(age AS INT) AS age_days, at_risk, paid,
       1 - product(1 - paid / at_risk) OVER (PARTITION BY online_order ORDER BY age) AS paid_share
FROM steps
