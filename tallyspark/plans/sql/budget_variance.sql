WITH l AS (SELECT strftime(o.order_ts, '%Y-%m') AS order_month, o.territory_id, s.category_id,
                  u.order_qty * u.unit_price * (1 - u.unit_price_discount) AS net,
                  coalesce(u.order_qty * (SELECT arg_max(h.standard_cost, h.start_ts) FROM cost_history h
                                          WHERE h.product_id = u.product_id AND h.start_ts <= o.order_ts), 0) AS cost
           FROM current_orders o JOIN unique_lines u ON u.order_id = o.order_id
           LEFT JOIN product p ON p.product_id = u.product_id LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
           WHERE u.unit_price IS NOT NULL),
a AS (SELECT order_month, territory_id, category_id, CAST(sum(net) AS DOUBLE) AS revenue, CAST(sum(net) - sum(cost) AS DOUBLE) AS margin
      FROM l GROUP BY ALL),
t AS (SELECT strftime(start_ts, '%Y-%m') AS order_month, territory_id, category_id, CAST(sum(revenue_target) AS DOUBLE) AS revenue_target,
             CAST(sum(margin_target) AS DOUBLE) AS margin_target
      FROM sales_target WHERE salesperson_id IS NULL GROUP BY ALL),
k AS (SELECT order_month, territory_id, category_id FROM a UNION SELECT order_month, territory_id, category_id FROM t),
j AS (SELECT k.*, coalesce(a.revenue, 0) AS revenue, coalesce(a.margin, 0) AS margin, t.revenue_target, t.margin_target
      FROM k
      LEFT JOIN a ON a.order_month = k.order_month AND a.territory_id IS NOT DISTINCT FROM k.territory_id AND a.category_id IS NOT DISTINCT FROM k.category_id
      LEFT JOIN t ON t.order_month = k.order_month AND t.territory_id IS NOT DISTINCT FROM k.territory_id AND t.category_id IS NOT DISTINCT FROM k.category_id)
SELECT order_month, territory_id, category_id, revenue, revenue_target, revenue - revenue_target AS revenue_variance,
       100 * (revenue - revenue_target) / nullif(revenue_target, 0) AS revenue_variance_pct,
       margin, margin_target, margin - margin_target AS margin_variance
FROM j
