WITH d AS (SELECT DISTINCT * FROM order_header),
l AS (SELECT *, date_diff('day', CAST(order_ts AS DATE), CAST(modified_ts AS DATE)) AS lag FROM d)
SELECT strftime(modified_ts, '%Y-%m') AS arrival_month, strftime(order_ts, '%Y-%m') AS order_month,
       CAST(count(*) AS BIGINT) AS late_rows, CAST(count(*) FILTER (WHERE revision_number > 1) AS BIGINT) AS revisions,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l WHERE lag > 30 GROUP BY 1, 2
