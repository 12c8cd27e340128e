WITH payments AS (SELECT order_id, settled_ts FROM order_settlement WHERE amount > 0)
SELECT order_id, customer_id, order_ts, order_ts + INTERVAL 60 DAYS AS alert_ts,
       CAST(coalesce(total_due, subtotal + tax_amt + freight) AS DECIMAL(19,4)) AS owed
FROM current_orders o
WHERE status <> 6 AND coalesce(total_due, subtotal + tax_amt + freight) > 0
  AND order_ts + INTERVAL 60 DAYS < (SELECT max(settled_ts) FROM payments)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id AND p.settled_ts <= o.order_ts + INTERVAL 60 DAYS)
