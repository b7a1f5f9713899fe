, per_order AS (
    SELECT customer_id, order_id, sum(quantity * unit_price_azn) AS total, count(*) AS items,
           min(order_ts) AS first_ts, max(order_ts) AS last_ts
    FROM fact GROUP BY 1, 2
), per_customer AS (
    SELECT customer_id, min(first_ts) AS first_order_ts, max(last_ts) AS last_order_ts, count(*) AS orders,
           CAST(sum(items) AS BIGINT) AS items, CAST(sum(total) AS DECIMAL(38, 2)) AS total_spent_azn,
           CAST(sum(total) * 100 AS HUGEINT) AS cents, count(total) AS n
    FROM per_order GROUP BY 1
), days AS (
    SELECT customer_id, count(DISTINCT order_date) AS active_days FROM fact GROUP BY 1
)
SELECT p.customer_id, first_order_ts, last_order_ts, orders, items, active_days, total_spent_azn,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * cents + n) // (2 * n) AS DECIMAL(38, 0)) * 0.01 END
           AS avg_order_value_azn
FROM per_customer p JOIN days d ON p.customer_id = d.customer_id
