WITH m AS (SELECT strftime(order_ts, '%Y-%m') AS order_month, CAST(round(sum(total_due), 0) AS DOUBLE) AS total_sales
           FROM current_orders GROUP BY 1),
g AS (SELECT order_month, total_sales, lag(total_sales) OVER (ORDER BY order_month) AS previous_month_sales,
             row_number() OVER (ORDER BY order_month) AS rn FROM m)
SELECT order_month, total_sales, previous_month_sales,
       (total_sales - previous_month_sales) / nullif(previous_month_sales, 0) * 100 AS sales_growth_percentage
FROM g WHERE rn > 1
