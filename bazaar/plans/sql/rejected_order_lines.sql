, reasons AS (
    SELECT _batch_id, CAST(left(order_ts, 10) AS DATE) AS order_day, order_id, customer_id, order_ts, product_id,
           currency, quantity, unit_price,
           CASE WHEN coalesce(q_dec <= 0, true) THEN 'quantity'
                WHEN coalesce(p_dec <= 0, true) THEN 'unit_price'
                WHEN order_id IS NULL THEN 'order_id'
                WHEN product_id IS NULL THEN 'product_id'
                WHEN customer_id IS NULL THEN 'customer_id'
                WHEN currency IS NULL THEN 'currency' END AS reason
    FROM lines_typed
)
SELECT * FROM reasons WHERE reason IS NOT NULL
