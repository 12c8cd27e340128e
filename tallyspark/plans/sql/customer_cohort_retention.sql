WITH o AS (SELECT customer_id, date_trunc('month', order_ts) AS ms FROM current_orders WHERE status <> 6),
c AS (SELECT customer_id, min(ms) AS cohort FROM o GROUP BY 1),
a AS (SELECT c.cohort, (year(o.ms) * 12 + month(o.ms)) - (year(c.cohort) * 12 + month(c.cohort)) AS months_since,
             count(DISTINCT o.customer_id) AS active_customers
      FROM o JOIN c USING (customer_id) GROUP BY 1, 2),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, CAST(a.months_since AS INTEGER) AS months_since,
       CAST(a.active_customers AS BIGINT) AS active_customers, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       100.0 * a.active_customers / sz.cohort_size AS retention_pct
FROM a JOIN sz USING (cohort)
