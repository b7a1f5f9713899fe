SELECT CASE grouping(order_month, category, country_code) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
           AS level,
       order_month, category, country_code,
       CAST(sum(quantity * unit_price_azn) AS DECIMAL(38, 2)) AS revenue_azn,
       count(DISTINCT order_id) AS orders
FROM wide
GROUP BY ROLLUP (order_month, category, country_code)
