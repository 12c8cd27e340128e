WITH base AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(order_ts) AS DATE), DATE '2025-07-01') AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, sum(total_due) AS monetary
  FROM current_orders WHERE status <> 6 AND total_due IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n FROM base),
r AS (SELECT b.*,
             row_number() OVER (ORDER BY recency_days DESC, customer_id) AS ri,
             row_number() OVER (ORDER BY frequency, customer_id) AS fi,
             row_number() OVER (ORDER BY monetary, customer_id) AS mi
      FROM base b),
s AS (SELECT r.*, CAST(ceil(5.0 * ri / n) AS INTEGER) AS r_score, CAST(ceil(5.0 * fi / n) AS INTEGER) AS f_score,
             CAST(ceil(5.0 * mi / n) AS INTEGER) AS m_score FROM r CROSS JOIN n)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM s
