WITH places AS (
  SELECT o.order_ts, o.customer_id, unnest(['all', 'group', 'country', 'territory']) AS place_level,
         unnest(['all', t.territory_group, t.country_code, t.territory_name]) AS place
  FROM current_orders o LEFT JOIN territory t ON t.territory_id = o.territory_id),
periods AS (
  SELECT *, unnest(['all', strftime(order_ts, '%Y'), strftime(order_ts, '%Y') || '-Q' || quarter(order_ts), strftime(order_ts, '%Y-%m')]) AS period
  FROM places)
SELECT period, place_level, place, count(DISTINCT customer_id) AS customers FROM periods GROUP BY ALL
