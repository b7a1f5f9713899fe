-- Shared steps: clean order items (one row per content key), the newest rates,
-- the order item fact converted to AZN, and the customer and product histories.
-- Each query file continues this WITH clause.
WITH
lines_typed AS (
    SELECT *,
           CAST(quantity AS DECIMAL(38, 18)) AS q_dec,
           CAST(unit_price AS DECIMAL(38, 18)) AS p_dec,
           regexp_replace(replace(order_ts, 'T', ' '), '([+-][0-9]{2}:[0-9]{2}|Z)$', '') AS ts_text
    FROM order_lines
),
keyed_lines AS (
    SELECT
        _batch_id,
        md5(concat_ws('-',
            coalesce(trim(order_id), ''), coalesce(trim(customer_id), ''), coalesce(trim(order_ts), ''),
            coalesce(trim(status), ''), coalesce(trim(currency), ''), coalesce(trim(product_id), ''),
            regexp_replace(regexp_replace(CAST(q_dec AS VARCHAR), '0+$', ''), '\.$', ''),
            regexp_replace(regexp_replace(CAST(p_dec AS VARCHAR), '0+$', ''), '\.$', ''))) AS order_item_key,
        left(trim(order_id), 50) AS order_id,
        left(trim(customer_id), 50) AS customer_id,
        left(trim(product_id), 50) AS product_id,
        CAST(CAST(ts_text AS TIMESTAMP) AS DATE) AS order_date,
        CAST(ts_text AS TIMESTAMP) AS order_ts,
        upper(trim(status)) AS order_status,
        upper(trim(currency)) AS currency_code,
        CAST(round_even(q_dec, 0) AS INTEGER) AS quantity,
        CAST(round(p_dec, 2) AS DECIMAL(18, 2)) AS unit_price
    FROM lines_typed
    WHERE q_dec > 0 AND p_dec > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL
      AND customer_id IS NOT NULL AND currency IS NOT NULL
),
clean_orders AS (
    SELECT DISTINCT order_item_key, order_id, customer_id, product_id, order_date, order_ts, order_status,
           currency_code, quantity, unit_price
    FROM keyed_lines
),
newest_payload AS (
    SELECT payload, source_url FROM fx_payloads ORDER BY fetched_at DESC, payload DESC LIMIT 1
),
rates AS (
    SELECT upper(regexp_replace(k, '^\s+|\s+$', '', 'g')) AS currency_code,
           CAST((payload::JSON -> 'rates') ->> k AS DOUBLE) AS rate_from_azn
    FROM newest_payload, unnest(json_keys(payload::JSON -> 'rates')) AS t(k)
),
rates_azn AS (
    SELECT currency_code,
           CASE WHEN rate_from_azn > 0 THEN CAST(round_even(1.0 / rate_from_azn, 6) AS DECIMAL(18, 6))
                ELSE CAST(0 AS DECIMAL(18, 6)) END AS rate_to_azn
    FROM rates
),
fact AS (
    SELECT o.order_item_key, o.order_id, o.customer_id, o.product_id, o.order_ts, o.order_date,
           o.order_status, o.quantity, o.unit_price AS original_unit_price, o.currency_code,
           CAST(CASE WHEN o.currency_code = 'AZN' THEN o.unit_price
                     ELSE round(o.unit_price * r.rate_to_azn, 2) END AS DECIMAL(18, 2)) AS unit_price_azn
    FROM clean_orders o LEFT JOIN rates_azn r ON o.currency_code = r.currency_code
),
customer_files AS (
    SELECT extract_date,
           CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE customer_id END AS customer_id,
           CASE WHEN full_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE full_name END AS full_name,
           CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE country END AS country,
           CASE WHEN segment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE segment END AS segment,
           CASE WHEN signup_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE signup_date END AS signup_date
    FROM customer_extracts
),
customers_clean AS (
    SELECT extract_date,
           left(trim(customer_id), 50) AS customer_id,
           trim(full_name) AS customer_name,
           CASE lower(trim(country))
               WHEN 'azerbaijan' THEN 'AZ' WHEN 'az' THEN 'AZ' WHEN 'turkey' THEN 'TR' WHEN 'tr' THEN 'TR'
               WHEN 'russia' THEN 'RU' WHEN 'ru' THEN 'RU' WHEN 'united states' THEN 'US' WHEN 'usa' THEN 'US'
               WHEN 'us' THEN 'US' WHEN 'germany' THEN 'DE' WHEN 'de' THEN 'DE' WHEN 'georgia' THEN 'GE'
               WHEN 'ge' THEN 'GE' ELSE upper(trim(country)) END AS country_code,
           upper(trim(segment)) AS customer_segment,
           CASE WHEN signup_date LIKE '%.%.%' THEN strptime(signup_date, '%d.%m.%Y')
                ELSE CAST(signup_date AS TIMESTAMP) END AS signup_date_ts
    FROM customer_files
    WHERE customer_id IS NOT NULL
),
silver_customers_by_day AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY extract_date, customer_id
            ORDER BY signup_date_ts DESC NULLS FIRST, customer_name DESC NULLS FIRST,
                     country_code DESC NULLS FIRST, customer_segment DESC NULLS FIRST) AS rn
        FROM customers_clean)
    WHERE rn = 1
),
customer_changes AS (
    SELECT *,
           lag(extract_date) OVER w IS NULL
           OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
           OR country_code IS DISTINCT FROM lag(country_code) OVER w
           OR customer_segment IS DISTINCT FROM lag(customer_segment) OVER w AS opens
    FROM silver_customers_by_day
    WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)
),
customer_history AS (
    SELECT customer_id, customer_name, country_code, customer_segment,
           CAST(extract_date AS TIMESTAMP) AS valid_from,
           lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY customer_id ORDER BY extract_date) AS valid_to
    FROM customer_changes WHERE opens
),
current_customers AS (
    SELECT customer_id, customer_name, country_code, customer_segment FROM customer_history WHERE valid_to IS NULL
)
,
product_files AS (
    SELECT extract_date,
           CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE product_id END AS product_id,
           CASE WHEN product_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE product_name END AS product_name,
           CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE category END AS category,
           CASE WHEN unit_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE unit_price END AS unit_price,
           CASE WHEN currency IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE currency END AS currency
    FROM product_extracts
),
products_clean AS (
    SELECT extract_date, left(trim(product_id), 50) AS product_id, trim(product_name) AS product_name,
           trim(category) AS category,
           CAST(round(CAST(unit_price AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS unit_price,
           upper(trim(currency)) AS currency_code
    FROM product_files WHERE product_id IS NOT NULL
),
silver_products_by_day AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY extract_date, product_id
            ORDER BY coalesce(upper(product_name) = 'DUPLICATE ROW', false),
                     product_name DESC NULLS FIRST, category DESC NULLS FIRST,
                     unit_price DESC NULLS FIRST, currency_code DESC NULLS FIRST) AS rn
        FROM products_clean)
    WHERE rn = 1 AND unit_price > 0
),
product_changes AS (
    SELECT *,
           lag(extract_date) OVER w IS NULL
           OR product_name IS DISTINCT FROM lag(product_name) OVER w
           OR category IS DISTINCT FROM lag(category) OVER w
           OR unit_price IS DISTINCT FROM lag(unit_price) OVER w
           OR currency_code IS DISTINCT FROM lag(currency_code) OVER w AS opens
    FROM silver_products_by_day
    WINDOW w AS (PARTITION BY product_id ORDER BY extract_date)
),
product_history AS (
    SELECT product_id, product_name, category, unit_price, currency_code,
           CAST(extract_date AS TIMESTAMP) AS valid_from,
           lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY product_id ORDER BY extract_date) AS valid_to
    FROM product_changes WHERE opens
),
current_products AS (
    SELECT product_id, product_name, category, unit_price, currency_code FROM product_history WHERE valid_to IS NULL
),
wide AS (
    SELECT f.*, CAST(date_trunc('month', f.order_ts) AS DATE) AS order_month,
           p.product_name, p.category, c.customer_name, c.country_code, c.customer_segment
    FROM fact f
    LEFT JOIN current_products p ON f.product_id = p.product_id
    LEFT JOIN current_customers c ON f.customer_id = c.customer_id
)
