, per AS (
    SELECT product_id, order_id,
           max(CASE WHEN order_status = 'CANCELLED' THEN 1 ELSE 0 END) AS c,
           max(CASE WHEN order_status = 'REFUNDED' THEN 1 ELSE 0 END) AS r
    FROM fact GROUP BY 1, 2
)
SELECT product_id, count(*) AS orders, CAST(sum(c) AS BIGINT) AS cancelled_orders, CAST(sum(r) AS BIGINT) AS refunded_orders,
       CAST((20000 * (sum(c) + sum(r)) + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) * 0.01 AS cancel_rate_pct
FROM per GROUP BY 1
