WITH l AS (SELECT ln.product_id, ln.order_qty * ln.unit_price AS gross, coalesce(so.discount_pct, 0) AS pct
           FROM unique_lines ln LEFT JOIN special_offer so ON so.offer_id = ln.special_offer_id
           WHERE ln.unit_price IS NOT NULL)
SELECT product_id, CAST(sum(gross) AS DOUBLE) AS revenue, CAST(sum(gross * pct) AS DOUBLE) AS discount_amount,
       CAST(sum(gross * pct) AS DOUBLE) / CAST(nullif(sum(gross), 0) AS DOUBLE) AS discount_rate
FROM l GROUP BY 1
