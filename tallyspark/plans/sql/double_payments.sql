WITH payments AS (
  SELECT p.*, o.customer_id,
         sum(p.amount) OVER (PARTITION BY p.order_id) - p.amount
           >= CASE WHEN o.status = 6 THEN 0 ELSE coalesce(o.total_due, o.subtotal + o.tax_amt + o.freight) END AS spare
  FROM (SELECT DISTINCT settlement_id, order_id, settled_ts, amount FROM order_settlement WHERE amount IS NOT NULL) p
  JOIN current_orders o ON o.order_id = p.order_id)
SELECT a.settlement_id, b.settlement_id AS repeat_settlement_id, a.customer_id, a.amount, b.amount AS repeat_amount
FROM payments a JOIN payments b ON b.customer_id = a.customer_id AND (a.settled_ts, a.settlement_id) < (b.settled_ts, b.settlement_id)
WHERE a.amount > 0 AND b.amount > 0 AND (a.spare OR b.spare)
  AND 100 * abs(a.amount - b.amount) <= greatest(a.amount, b.amount) AND b.settled_ts <= a.settled_ts + INTERVAL 720 HOURS
