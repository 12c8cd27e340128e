WITH c AS (SELECT year(order_ts) AS y, customer_id, count(*) AS n FROM current_orders WHERE status <> 6 GROUP BY 1, 2)
SELECT CAST(y AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate_pct
FROM c GROUP BY 1
