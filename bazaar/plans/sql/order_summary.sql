SELECT order_id, min(customer_id) AS customer_id, min(order_ts) AS first_ts, max(order_ts) AS last_ts,
       coalesce(list_sort(list_distinct(list(order_status) FILTER (WHERE order_status IS NOT NULL))), []) AS statuses,
       count(*) AS items, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT currency_code) AS currencies,
       CAST(sum(quantity * unit_price_azn) AS DECIMAL(38, 2)) AS total_azn,
       count(*) FILTER (WHERE unit_price_azn IS NULL) AS unpriced_items
FROM fact GROUP BY 1
