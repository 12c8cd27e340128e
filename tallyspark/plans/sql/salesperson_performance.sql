WITH q AS (
  SELECT strftime(order_ts, '%Y') || '-Q' || CAST(quarter(order_ts) AS VARCHAR) AS order_quarter, salesperson_id,
         count(*) AS orders, sum(total_due) AS sales, count(DISTINCT customer_id) AS customers
  FROM current_orders WHERE salesperson_id IS NOT NULL AND status <> 6 GROUP BY 1, 2)
SELECT order_quarter, salesperson_id, CAST(orders AS BIGINT) AS orders, CAST(sales AS DOUBLE) AS sales,
       CAST(customers AS BIGINT) AS customers,
       CAST(rank() OVER (PARTITION BY order_quarter ORDER BY sales DESC NULLS LAST) AS INTEGER) AS sales_rank,
       100 * CAST(sales AS DOUBLE) / CAST(nullif(sum(sales) OVER (PARTITION BY order_quarter), 0) AS DOUBLE) AS sales_share_pct
FROM q
