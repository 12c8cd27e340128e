WITH payments AS (SELECT DISTINCT ON (settlement_id) * FROM order_settlement WHERE amount IS NOT NULL),
o AS (SELECT order_id, customer_id, order_ts, due_ts,
             CAST(CASE WHEN status = 6 THEN 0 ELSE coalesce(total_due, subtotal + tax_amt + freight) END AS DECIMAL(19,4)) AS billed
      FROM current_orders),
p AS (SELECT order_id, count(*) AS payments, sum(amount) AS paid, max(settled_ts) AS last_payment_ts FROM payments GROUP BY order_id),
l AS (SELECT o.*, coalesce(p.payments, 0) AS payments, coalesce(p.paid, 0) AS paid, p.last_payment_ts FROM o LEFT JOIN p USING (order_id))
SELECT order_id, customer_id, order_ts, due_ts, billed, payments, paid, billed - paid AS balance, last_payment_ts,
       CASE WHEN billed = paid THEN 'settled' WHEN billed < paid THEN 'overpaid' WHEN payments = 0 THEN 'unpaid' ELSE 'part-paid' END AS state
FROM l
