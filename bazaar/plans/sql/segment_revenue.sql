SELECT order_month, customer_segment, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity * unit_price_azn) AS DECIMAL(38, 2)) AS revenue_azn
FROM wide GROUP BY 1, 2
