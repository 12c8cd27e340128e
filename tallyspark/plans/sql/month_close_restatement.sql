WITH c AS (SELECT order_id, date_trunc('month', order_ts) AS m, CASE WHEN status = 6 THEN 0 ELSE coalesce(total_due, 0) END AS amount FROM current_orders),
closing AS (SELECT h.order_id, arg_max(CASE WHEN h.status = 6 THEN 0 ELSE coalesce(h.total_due, 0) END, h.revision_number) AS amount
            FROM order_header h JOIN c USING (order_id)
            WHERE h.modified_ts < c.m + INTERVAL 1 MONTH + INTERVAL 15 DAY GROUP BY h.order_id)
SELECT strftime(c.m, '%Y-%m') AS order_month, coalesce(sum(x.amount), 0) AS closed_revenue,
       count(*) FILTER (WHERE x.order_id IS NULL) AS late_orders,
       coalesce(sum(c.amount) FILTER (WHERE x.order_id IS NULL), 0) AS late_revenue,
       count(*) FILTER (WHERE x.amount <> c.amount) AS changed_orders,
       coalesce(sum(c.amount - x.amount) FILTER (WHERE x.amount <> c.amount), 0) AS changed_revenue,
       sum(c.amount) AS current_revenue
FROM c LEFT JOIN closing x USING (order_id) GROUP BY c.m
