, per_row AS (
    SELECT CAST(left(order_ts, 10) AS DATE) AS order_day, * FROM order_lines
), repeats AS (
    SELECT order_day, sum(n - 1) AS repeat_rows FROM (
        SELECT order_day, count(*) AS n FROM per_row
        GROUP BY order_day, _batch_id, _ingested_at, _source_name, order_id, customer_id, order_ts, status,
                 currency, product_id, quantity, unit_price) GROUP BY 1
)
SELECT p.order_day, count(*) AS rows, count(DISTINCT _batch_id) AS batches, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE status IS NULL) AS null_status,
       count(*) FILTER (WHERE currency IS NULL) AS null_currency,
       count(*) FILTER (WHERE coalesce(CAST(quantity AS DECIMAL(38, 18)) <= 0, true)) AS bad_quantity,
       count(*) FILTER (WHERE coalesce(CAST(unit_price AS DECIMAL(38, 18)) <= 0, true)) AS bad_price,
       CAST(any_value(r.repeat_rows) AS BIGINT) AS repeat_rows,
       max(_ingested_at) AS last_ingested_at
FROM per_row p LEFT JOIN repeats r ON p.order_day = r.order_day
GROUP BY p.order_day
