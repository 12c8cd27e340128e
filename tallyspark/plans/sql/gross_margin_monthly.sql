WITH l AS (SELECT l.detail_id, l.product_id, l.order_qty, l.unit_price, l.unit_price_discount, o.order_ts
           FROM current_orders o JOIN unique_lines l ON l.order_id = o.order_id WHERE l.unit_price IS NOT NULL),
m AS (SELECT l.*, h.standard_cost AS cost,
             row_number() OVER (PARTITION BY l.detail_id ORDER BY h.start_ts DESC NULLS LAST) AS rn
      FROM l LEFT JOIN cost_history h ON h.product_id = l.product_id AND h.start_ts <= l.order_ts),
a AS (SELECT strftime(order_ts, '%Y-%m') AS order_month,
             sum(order_qty * unit_price * (1 - unit_price_discount)) AS net,
             sum(order_qty * cost) AS cogs, count(*) FILTER (WHERE cost IS NULL) AS uncosted
      FROM m WHERE rn = 1 GROUP BY 1)
SELECT order_month, CAST(net AS DOUBLE) AS net_revenue, CAST(cogs AS DOUBLE) AS cogs, CAST(uncosted AS BIGINT) AS uncosted_lines,
       100 * CAST(net - cogs AS DOUBLE) / CAST(nullif(net, 0) AS DOUBLE) AS gross_margin_pct
FROM a
