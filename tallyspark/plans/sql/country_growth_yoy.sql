WITH m AS (
  SELECT t.country_code, date_trunc('month', o.order_ts) AS ms, sum(o.total_due) AS total
  FROM current_orders o LEFT JOIN territory t ON t.territory_id = o.territory_id
  GROUP BY 1, 2)
SELECT a.country_code, strftime(a.ms, '%Y-%m') AS order_month, CAST(a.total AS DOUBLE) AS total_sales,
       CAST(b.total AS DOUBLE) AS previous_year_sales,
       100 * CAST(a.total - b.total AS DOUBLE) / CAST(nullif(b.total, 0) AS DOUBLE) AS growth_pct
FROM m a JOIN m b ON a.country_code IS NOT DISTINCT FROM b.country_code AND b.ms = a.ms - INTERVAL 12 MONTH
WHERE b.total IS NOT NULL
