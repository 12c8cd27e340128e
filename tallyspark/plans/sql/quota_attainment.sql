WITH o AS (SELECT date_trunc('quarter', order_ts) AS q, salesperson_id, total_due,
                  nullif((SELECT arg_max(t.revenue_target, (t.start_ts, t.target_id)) FROM sales_target t
                          WHERE t.salesperson_id = c.salesperson_id AND t.start_ts <= c.order_ts), 0) AS quota
           FROM current_orders c WHERE salesperson_id IS NOT NULL AND status <> 6),
closing AS (SELECT q, salesperson_id, nullif(arg_max(revenue_target, (start_ts, target_id)), 0) AS closing_quota
            FROM (SELECT DISTINCT q FROM o) JOIN sales_target t ON t.start_ts < q + INTERVAL 3 MONTH
            WHERE salesperson_id IS NOT NULL GROUP BY q, salesperson_id),
s AS (SELECT q, salesperson_id, count(*) AS orders, sum(total_due) AS sales, count(quota) AS with_quota,
             sum(CAST(total_due AS DOUBLE) / CAST(quota AS DOUBLE)) AS attained, sum(total_due) FILTER (WHERE quota IS NULL) AS unquoted
      FROM o GROUP BY q, salesperson_id)
SELECT year(q) || '-Q' || quarter(q) AS order_quarter, salesperson_id, coalesce(orders, 0) AS orders,
       CAST(coalesce(sales, 0) AS DOUBLE) AS sales, closing_quota,
       CASE WHEN orders IS NULL THEN 0 WHEN with_quota > 0 THEN 100 * coalesce(attained, 0) END AS attainment_pct,
       CAST(coalesce(unquoted, 0) AS DOUBLE) AS sales_without_quota
FROM s FULL JOIN (SELECT * FROM closing WHERE closing_quota IS NOT NULL) USING (q, salesperson_id)
