, o AS (
    SELECT order_id, min(order_ts) AS t, sum(quantity * unit_price_azn) AS total FROM fact GROUP BY 1
)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(total) AS DECIMAL(38, 2)) AS revenue_azn
FROM o GROUP BY 1, 2
