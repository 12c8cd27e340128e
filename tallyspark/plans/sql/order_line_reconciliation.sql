WITH lt AS (
  SELECT order_id, sum(order_qty * unit_price * (1 - unit_price_discount)) AS net, count(*) AS n,
         count(*) FILTER (WHERE unit_price IS NULL) AS null_n
  FROM unique_lines GROUP BY 1)
SELECT o.order_id, CAST(o.subtotal AS DOUBLE) AS subtotal, CAST(coalesce(lt.net, 0) AS DOUBLE) AS line_total,
       CAST(o.subtotal - coalesce(lt.net, 0) AS DOUBLE) AS difference,
       CAST(coalesce(lt.n, 0) AS BIGINT) AS lines, CAST(coalesce(lt.null_n, 0) AS BIGINT) AS null_price_lines
FROM current_orders o LEFT JOIN lt ON lt.order_id = o.order_id
WHERE abs(o.subtotal - coalesce(lt.net, 0)) > 0.01
