WITH m AS (SELECT strftime(order_ts, '%Y') || '-Q' || CAST(quarter(order_ts) AS VARCHAR) AS order_quarter,
                  CAST(round(sum(total_due), 0) AS DOUBLE) AS total_sales
           FROM current_orders GROUP BY 1),
g AS (SELECT order_quarter, total_sales, lag(total_sales) OVER (ORDER BY order_quarter) AS previous_quarter_sales,
             row_number() OVER (ORDER BY order_quarter) AS rn FROM m)
SELECT order_quarter, total_sales, previous_quarter_sales,
       (total_sales - previous_quarter_sales) / nullif(previous_quarter_sales, 0) * 100 AS sales_growth_percentage
FROM g WHERE rn > 1
