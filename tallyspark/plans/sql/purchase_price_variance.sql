WITH l AS (SELECT DISTINCT ON (purchase_detail_id) * FROM purchase_order WHERE status <> 3 AND received_qty IS NOT NULL),
c AS (SELECT strftime(order_ts, '%Y-%m') AS order_month, product_id, received_qty, unit_price,
             (SELECT arg_max(h.standard_cost, h.start_ts) FROM cost_history h WHERE h.product_id = l.product_id AND h.start_ts <= l.order_ts) AS cost
      FROM l),
a AS (SELECT order_month, product_id, coalesce(sum(received_qty) FILTER (WHERE cost IS NOT NULL), 0) AS received_qty,
             coalesce(sum(received_qty * unit_price) FILTER (WHERE cost IS NOT NULL), 0) AS actual_cost,
             coalesce(sum(received_qty * cost), 0) AS standard_cost, count(*) FILTER (WHERE cost IS NULL) AS uncosted_lines
      FROM c GROUP BY order_month, product_id)
SELECT order_month, product_id, CAST(received_qty AS BIGINT) AS received_qty, actual_cost, standard_cost,
       actual_cost - standard_cost AS variance, uncosted_lines
FROM a
