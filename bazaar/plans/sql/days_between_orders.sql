, o AS (
    SELECT order_id, min(order_ts) AS t, min(customer_id) AS customer_id FROM fact GROUP BY 1
), g AS (
    SELECT customer_id, t, epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY customer_id ORDER BY t) AS gap FROM o
)
SELECT customer_id, count(*) AS orders, avg(gap) / 86400e6 AS mean_gap_days, max(gap) / 86400e6 AS max_gap_days,
       max(t) AS last_order_ts
FROM g GROUP BY 1 HAVING count(*) >= 2
