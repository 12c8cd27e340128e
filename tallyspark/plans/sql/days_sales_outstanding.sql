WITH base AS (SELECT * FROM current_orders WHERE year(order_ts) = 2024 AND credit_card_id IS NOT NULL)
SELECT CAST((SELECT sum(total_due) FROM base WHERE due_ts > TIMESTAMP '2024-07-31 00:00:00') AS DOUBLE)
       / CAST(nullif((SELECT sum(total_due) FROM base), 0) AS DOUBLE) * 365 AS days_sales_outstanding
