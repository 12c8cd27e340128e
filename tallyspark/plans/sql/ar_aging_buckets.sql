WITH o AS (
  SELECT total_due, date_diff('day', CAST(order_ts AS DATE), DATE '2025-06-30') AS age
  FROM current_orders WHERE status <> 6 AND order_ts <= TIMESTAMP '2025-06-30 00:00:00' AND due_ts > TIMESTAMP '2025-06-30 00:00:00')
SELECT CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30' ELSE '31+' END AS bucket,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_due) AS DOUBLE) AS amount
FROM o GROUP BY 1
