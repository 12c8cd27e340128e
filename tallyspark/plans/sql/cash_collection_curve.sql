WITH payments AS (SELECT DISTINCT ON (settlement_id) * FROM order_settlement WHERE amount IS NOT NULL),
o AS (SELECT *, date_trunc('month', order_ts) AS m FROM current_orders WHERE status <> 6 AND total_due IS NOT NULL),
i AS (SELECT m, sum(total_due) AS invoiced FROM o GROUP BY m),
c AS (SELECT m, sum(amount) FILTER (WHERE settled_ts <= order_ts + INTERVAL 30 DAY) AS p30,
             sum(amount) FILTER (WHERE settled_ts <= order_ts + INTERVAL 60 DAY) AS p60,
             sum(amount) FILTER (WHERE settled_ts <= order_ts + INTERVAL 90 DAY) AS p90
      FROM o JOIN payments USING (order_id) GROUP BY m),
k AS (SELECT max(settled_ts) AS known FROM payments)
SELECT strftime(i.m, '%Y-%m') AS order_month, CAST(invoiced AS DOUBLE) AS invoiced,
       CASE WHEN i.m + INTERVAL 1 MONTH + INTERVAL 30 DAY <= known THEN 100 * CAST(coalesce(p30, 0) AS DOUBLE) / CAST(nullif(invoiced, 0) AS DOUBLE) END AS collected_30_pct,
       CASE WHEN i.m + INTERVAL 1 MONTH + INTERVAL 60 DAY <= known THEN 100 * CAST(coalesce(p60, 0) AS DOUBLE) / CAST(nullif(invoiced, 0) AS DOUBLE) END AS collected_60_pct,
       CASE WHEN i.m + INTERVAL 1 MONTH + INTERVAL 90 DAY <= known THEN 100 * CAST(coalesce(p90, 0) AS DOUBLE) / CAST(nullif(invoiced, 0) AS DOUBLE) END AS collected_90_pct
FROM i LEFT JOIN c ON c.m = i.m CROSS JOIN k
