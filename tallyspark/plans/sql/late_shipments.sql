SELECT order_id, customer_id, order_ts, due_ts, ship_ts,
       CAST(date_diff('day', CAST(due_ts AS DATE), CAST(coalesce(ship_ts, TIMESTAMP '2025-06-30 00:00:00') AS DATE)) AS INTEGER) AS days_late
FROM current_orders
WHERE status <> 6 AND (ship_ts > due_ts OR (ship_ts IS NULL AND due_ts < TIMESTAMP '2025-06-30 00:00:00'))
