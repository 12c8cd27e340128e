WITH l AS (SELECT l.detail_id, l.product_id, l.order_qty, l.unit_price, l.unit_price_discount, o.order_ts
           FROM current_orders o JOIN unique_lines l ON l.order_id = o.order_id WHERE l.unit_price IS NOT NULL),
m AS (SELECT l.*, h.standard_cost AS cost,
             row_number() OVER (PARTITION BY l.detail_id ORDER BY h.start_ts DESC NULLS LAST) AS rn
      FROM l LEFT JOIN cost_history h ON h.product_id = l.product_id AND h.start_ts <= l.order_ts),
a AS (SELECT product_id, sum(order_qty) AS units, sum(order_qty * unit_price * (1 - unit_price_discount)) AS net,
             coalesce(sum(order_qty * cost), 0) AS cogs, count(*) FILTER (WHERE cost IS NULL) AS uncosted
      FROM m WHERE rn = 1 GROUP BY 1)
SELECT a.product_id, p.product_name, CAST(a.units AS BIGINT) AS units, CAST(a.net AS DOUBLE) AS net_revenue,
       CAST(a.cogs AS DOUBLE) AS cogs, CAST(a.net - a.cogs AS DOUBLE) AS gross_profit, CAST(a.uncosted AS BIGINT) AS uncosted_lines,
       CAST(dense_rank() OVER (ORDER BY a.net - a.cogs DESC) AS INTEGER) AS profit_rank
FROM a LEFT JOIN product p ON p.product_id = a.product_id
