SELECT order_item_key, order_id, customer_id, product_id, order_date, order_ts, order_status, currency_code,
       quantity, unit_price
FROM clean_orders
