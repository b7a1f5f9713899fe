, raw AS (
    SELECT CAST(left(order_ts, 10) AS DATE) AS order_day, count(*) AS raw_rows,
           count(*) FILTER (WHERE NOT (coalesce(q_dec > 0, false) AND coalesce(p_dec > 0, false)
               AND order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
               AND currency IS NOT NULL)) AS rejected_rows
    FROM lines_typed GROUP BY 1
), keys AS (
    SELECT order_date AS order_day, count(DISTINCT order_item_key) AS clean_keys FROM keyed_lines GROUP BY 1
), facts AS (
    SELECT order_date AS order_day, count(*) AS fact_rows, count(*) FILTER (WHERE unit_price_azn IS NULL) AS unpriced_rows
    FROM fact GROUP BY 1
)
SELECT r.order_day, raw_rows, rejected_rows, raw_rows - rejected_rows AS valid_rows,
       coalesce(clean_keys, 0) AS clean_keys, coalesce(fact_rows, 0) AS fact_rows,
       coalesce(unpriced_rows, 0) AS unpriced_rows
FROM raw r LEFT JOIN keys k ON r.order_day = k.order_day LEFT JOIN facts f ON r.order_day = f.order_day
