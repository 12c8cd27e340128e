SELECT strftime(o.order_ts, '%Y-%m') AS order_month, CAST(round(sum(o.total_due), 0) AS DOUBLE) AS revenue, t.country_code
FROM current_orders o LEFT JOIN territory t ON t.territory_id = o.territory_id
GROUP BY t.country_code, 1
