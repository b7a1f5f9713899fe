SELECT order_id, product_id, count(DISTINCT order_item_key) AS versions,
       coalesce(list_sort(list_distinct(list(order_status) FILTER (WHERE order_status IS NOT NULL))), []) AS statuses,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM clean_orders GROUP BY 1, 2 HAVING count(DISTINCT order_item_key) >= 2
