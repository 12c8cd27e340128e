WITH items AS (SELECT DISTINCT o.order_id, l.product_id FROM current_orders o JOIN unique_lines l ON l.order_id = o.order_id),
n AS (SELECT count(DISTINCT order_id) AS n FROM items),
c AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, CAST(p.pair_orders AS BIGINT) AS pair_orders,
       p.pair_orders / n.n AS support,
       p.pair_orders / ca.baskets AS confidence_a_to_b,
       (p.pair_orders / n.n) / ((ca.baskets / n.n) * (cb.baskets / n.n)) AS lift
FROM pairs p CROSS JOIN n
JOIN c ca ON ca.product_id = p.product_a
JOIN c cb ON cb.product_id = p.product_b
