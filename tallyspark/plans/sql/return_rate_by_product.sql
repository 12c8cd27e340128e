WITH r AS (SELECT detail_id, sum(return_qty) AS returned
           FROM (SELECT DISTINCT ON (settlement_id) * FROM order_settlement WHERE return_qty IS NOT NULL) GROUP BY detail_id),
l AS (SELECT strftime(o.order_ts, '%Y-%m') AS order_month, u.product_id, u.order_qty, u.unit_price, u.unit_price_discount,
             coalesce(r.returned, 0) AS returned,
             (SELECT arg_max(h.standard_cost, h.start_ts) FROM cost_history h WHERE h.product_id = u.product_id AND h.start_ts <= o.order_ts) AS cost
      FROM current_orders o JOIN unique_lines u ON u.order_id = o.order_id LEFT JOIN r ON r.detail_id = u.detail_id)
SELECT order_month, product_id, CAST(sum(order_qty) AS BIGINT) AS units_sold, CAST(sum(returned) AS BIGINT) AS units_returned,
       100 * CAST(sum(returned) AS DOUBLE) / nullif(CAST(sum(order_qty) AS DOUBLE), 0) AS return_rate_pct,
       CAST(sum((order_qty - returned) * CAST(unit_price AS DOUBLE) * (1 - CAST(unit_price_discount AS DOUBLE))) AS DOUBLE) AS net_revenue,
       CAST(sum((order_qty - returned) * CAST(cost AS DOUBLE)) AS DOUBLE) AS net_cogs
FROM l GROUP BY order_month, product_id
