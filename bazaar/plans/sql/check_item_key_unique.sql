SELECT order_item_key, count(*) AS copies FROM fact WHERE order_item_key IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
