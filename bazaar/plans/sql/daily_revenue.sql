SELECT order_date, count(*) AS items, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity * unit_price_azn) AS DECIMAL(38, 2)) AS revenue_azn,
       CAST(sum(CASE WHEN coalesce(order_status IN ('CANCELLED', 'REFUNDED'), false) THEN NULL
                     ELSE quantity * unit_price_azn END) AS DECIMAL(38, 2)) AS net_revenue_azn
FROM fact GROUP BY 1
