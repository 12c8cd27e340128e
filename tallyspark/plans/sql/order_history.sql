WITH moments AS (SELECT DISTINCT order_id, modified_ts AS t FROM order_header),
states AS (  -- the newest revision known at each arrival
  SELECT m.order_id, m.t, max_by({'status': h.status, 'ship_ts': h.ship_ts, 'subtotal': h.subtotal, 'tax_amt': h.tax_amt,
                                  'freight': h.freight, 'total_due': h.total_due}, h.revision_number) AS s
  FROM moments m JOIN order_header h ON h.order_id = m.order_id AND h.modified_ts <= m.t GROUP BY 1, 2),
changes AS (
  SELECT * FROM (SELECT *, lag(s) OVER w AS former, row_number() OVER w AS n FROM states WINDOW w AS (PARTITION BY order_id ORDER BY t))
  WHERE n = 1 OR s IS DISTINCT FROM former)
SELECT order_id, t AS valid_from, lead(t) OVER (PARTITION BY order_id ORDER BY t) AS valid_to,
       s.status, s.ship_ts, s.subtotal, s.tax_amt, s.freight, s.total_due
FROM changes
