WITH l AS (SELECT ship_method_id, year(order_ts) AS y,
                  date_diff('day', CAST(order_ts AS DATE), CAST(ship_ts AS DATE)) AS lead
           FROM current_orders WHERE ship_ts IS NOT NULL),
r AS (SELECT *, cume_dist() OVER (PARTITION BY ship_method_id, y ORDER BY lead) AS cd FROM l)
SELECT ship_method_id, CAST(y AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS orders,
       avg(lead) AS avg_lead_days, CAST(min(lead) AS INTEGER) AS min_lead_days, CAST(max(lead) AS INTEGER) AS max_lead_days,
       CAST(min(lead) FILTER (WHERE cd >= 0.9) AS INTEGER) AS p90_lead_days
FROM r GROUP BY 1, 2
