WITH l AS (SELECT l.detail_id, l.order_id, l.product_id, o.order_ts
           FROM current_orders o JOIN unique_lines l ON l.order_id = o.order_id),
m AS (SELECT l.*, h.standard_cost, h.start_ts,
             row_number() OVER (PARTITION BY l.detail_id ORDER BY h.start_ts DESC NULLS LAST) AS rn
      FROM l LEFT JOIN cost_history h ON h.product_id = l.product_id AND h.start_ts <= l.order_ts)
SELECT detail_id, order_id, product_id, order_ts, standard_cost AS asof_cost, start_ts AS cost_start_ts
FROM m WHERE rn = 1
