WITH r AS (
  SELECT h.*, row_number() OVER (PARTITION BY h ORDER BY h.order_id) AS copy_no,
         max(revision_number) OVER (PARTITION BY order_id) AS top_rev
  FROM order_header h),
f AS (
  SELECT 'null_total' AS rule, order_id FROM r WHERE total_due IS NULL
  UNION ALL SELECT 'due_before_order', order_id FROM r WHERE due_ts < order_ts
  UNION ALL SELECT 'ship_before_order', order_id FROM r WHERE ship_ts < order_ts
  UNION ALL SELECT 'unknown_territory', order_id FROM r
            WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM territory)
  UNION ALL SELECT 'duplicate_row', order_id FROM r WHERE copy_no > 1
  UNION ALL SELECT 'superseded_revision', order_id FROM r WHERE revision_number < top_rev),
rules AS (SELECT unnest(['null_total', 'due_before_order', 'ship_before_order', 'unknown_territory',
                         'duplicate_row', 'superseded_revision']) AS rule)
SELECT rules.rule, CAST(count(f.order_id) AS BIGINT) AS failing_rows, CAST(count(DISTINCT f.order_id) AS BIGINT) AS distinct_orders
FROM rules LEFT JOIN f ON f.rule = rules.rule
GROUP BY 1
