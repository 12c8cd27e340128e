SELECT t.territory_name, CAST(year(o.order_ts) AS INTEGER) AS order_year,
       CAST(sum(o.subtotal) AS DOUBLE) AS subtotal, CAST(sum(o.tax_amt) AS DOUBLE) AS tax_amt,
       CAST(sum(o.freight) AS DOUBLE) AS freight,
       100 * CAST(sum(o.freight) AS DOUBLE) / CAST(nullif(sum(o.subtotal), 0) AS DOUBLE) AS freight_pct,
       100 * CAST(sum(o.tax_amt) AS DOUBLE) / CAST(nullif(sum(o.subtotal), 0) AS DOUBLE) AS tax_pct
FROM current_orders o LEFT JOIN territory t ON t.territory_id = o.territory_id
WHERE o.status <> 6
GROUP BY 1, 2
