SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, currency_code, count(*) AS items,
       count(DISTINCT order_id) AS orders,
       CAST(sum(quantity * original_unit_price) AS DECIMAL(38, 2)) AS original_value,
       CAST(sum(quantity * unit_price_azn) AS DECIMAL(38, 2)) AS value_azn
FROM fact GROUP BY 1, 2
