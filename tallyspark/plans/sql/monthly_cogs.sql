SELECT strftime(o.order_ts, '%Y-%m') AS order_month,
       CAST(sum(l.order_qty) AS BIGINT) AS qty,
       CAST(round(sum(l.order_qty * h.standard_cost), 0) AS DOUBLE) AS total_cogs
FROM current_orders o
LEFT JOIN unique_lines l ON l.order_id = o.order_id
LEFT JOIN product p ON p.product_id = l.product_id
LEFT JOIN cost_history h ON h.product_id = p.product_id AND o.order_ts >= h.start_ts
                         AND (h.end_ts IS NULL OR o.order_ts <= h.end_ts)
GROUP BY 1
