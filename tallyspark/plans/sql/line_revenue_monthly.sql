SELECT strftime(o.order_ts, '%Y-%m') AS order_month,
       CAST(sum(l.order_qty * l.unit_price * (1 - l.unit_price_discount)) AS DOUBLE) AS net_revenue,
       CAST(sum(l.order_qty) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines
FROM current_orders o JOIN unique_lines l ON l.order_id = o.order_id
GROUP BY 1
