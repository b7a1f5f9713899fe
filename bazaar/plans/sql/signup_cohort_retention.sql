, last_day AS (
    SELECT max(extract_date) AS d FROM customer_extracts
), cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', signup_date_ts) AS DATE) AS cohort_month
    FROM silver_customers_by_day, last_day WHERE extract_date = d AND signup_date_ts IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
), active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS order_month FROM fact
), counts AS (
    SELECT c.cohort_month, a.order_month, count(*) AS active_customers
    FROM active a JOIN cohorts c ON a.customer_id = c.customer_id GROUP BY 1, 2
)
SELECT c.cohort_month, c.order_month, CAST(date_diff('month', c.cohort_month, c.order_month) AS INTEGER) AS months_since,
       s.cohort_size, c.active_customers,
       CAST((20000 * active_customers + cohort_size) // (2 * cohort_size) AS DECIMAL(38, 0)) * 0.01 AS retention_pct
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month
