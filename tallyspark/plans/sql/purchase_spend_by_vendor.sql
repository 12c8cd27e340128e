WITH l AS (SELECT DISTINCT ON (purchase_detail_id) * FROM purchase_order WHERE status <> 3),
a AS (SELECT strftime(order_ts, '%Y-%m') AS order_month, vendor_id, count(DISTINCT purchase_order_id) AS purchase_orders,
             CAST(sum(order_qty * unit_price) AS DOUBLE) AS spend,
             avg(date_diff('day', CAST(order_ts AS DATE), CAST(received_ts AS DATE))) AS avg_lead_days,
             CAST(coalesce(sum(received_qty), 0) AS BIGINT) AS received_qty, CAST(coalesce(sum(rejected_qty), 0) AS BIGINT) AS rejected_qty
      FROM l GROUP BY ALL)
SELECT a.order_month, a.vendor_id, v.vendor_name, a.purchase_orders, a.spend, a.avg_lead_days, a.received_qty, a.rejected_qty,
       100.0 * CAST(a.rejected_qty AS DOUBLE) / nullif(a.received_qty, 0) AS rejected_pct
FROM a LEFT JOIN vendor v USING (vendor_id)
