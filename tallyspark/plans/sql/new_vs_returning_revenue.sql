WITH r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS rn FROM current_orders)
SELECT strftime(order_ts, '%Y-%m') AS order_month, CASE WHEN rn = 1 THEN 'new' ELSE 'returning' END AS buyer_type,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_due) AS DOUBLE) AS sales
FROM r GROUP BY 1, 2
