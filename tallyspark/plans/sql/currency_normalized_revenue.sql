WITH o AS (SELECT c.order_ts, c.total_due, t.country_code,
                  CASE WHEN t.country_code = 'US' THEN 'USD' WHEN t.country_code = 'CA' THEN 'CAD' WHEN t.country_code IN ('DE', 'ES', 'FR') THEN 'EUR'
                       WHEN t.country_code = 'GB' THEN 'GBP' WHEN t.country_code = 'AU' THEN 'AUD' WHEN t.country_code = 'AR' THEN 'ARS' END AS currency_code
           FROM current_orders c LEFT JOIN territory t USING (territory_id)),
r AS (SELECT to_currency, rate_ts, average_rate FROM currency_rate WHERE from_currency = 'USD'),
x AS (SELECT o.*, CASE WHEN currency_code = 'USD' THEN 1 ELSE nullif(CAST(r.average_rate AS DOUBLE), 0) END AS rate
      FROM o ASOF LEFT JOIN r ON r.to_currency = o.currency_code AND r.rate_ts <= o.order_ts)
SELECT strftime(order_ts, '%Y-%m') AS order_month, country_code, currency_code, CAST(sum(total_due) AS DOUBLE) AS revenue_local,
       sum(CAST(total_due AS DOUBLE) / rate) AS revenue_usd,
       count(*) FILTER (WHERE total_due IS NOT NULL AND rate IS NULL) AS unconverted_orders
FROM x GROUP BY ALL
