SELECT currency_code, count(*) AS items, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity * original_unit_price) AS DECIMAL(38, 2)) AS original_value
FROM fact WHERE unit_price_azn IS NULL GROUP BY 1
