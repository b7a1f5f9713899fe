, baskets AS (
    SELECT DISTINCT order_id, product_id FROM fact WHERE product_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS n FROM fact
), counts AS (
    SELECT product_id, count(*) AS c FROM baskets GROUP BY 1
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT product_a, product_b, pair_orders,
       pair_orders / n AS support, pair_orders / ca.c AS confidence_ab, pair_orders / cb.c AS confidence_ba,
       pair_orders * n / (ca.c * cb.c) AS lift
FROM pairs
JOIN counts ca ON ca.product_id = pairs.product_a
JOIN counts cb ON cb.product_id = pairs.product_b
CROSS JOIN total
WHERE pair_orders >= 2 AND pair_orders >= 0.0005 * n
