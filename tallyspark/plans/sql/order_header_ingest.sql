WITH top AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_ts DESC) AS rn
  FROM order_header)
SELECT * EXCLUDE (rn) FROM top
WHERE rn = 1 AND total_due IS NOT NULL AND NOT (due_ts < order_ts) AND status BETWEEN 1 AND 6
