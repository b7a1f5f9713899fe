, base AS (
    SELECT customer_id, max(order_date) AS last_day, count(DISTINCT order_id) AS frequency,
           CAST(coalesce(sum(quantity * unit_price_azn), 0) AS DECIMAL(38, 2)) AS monetary
    FROM fact GROUP BY 1
), ref AS (
    SELECT CAST(max(order_date) + INTERVAL 1 DAY AS DATE) AS ref_date FROM fact
), measured AS (
    SELECT customer_id, CAST(date_diff('day', last_day, ref_date) AS INTEGER) AS recency_days, frequency, monetary
    FROM base, ref
), shares AS (
    SELECT *, count(*) OVER () AS n,
           count(*) OVER (ORDER BY recency_days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le_r,
           count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le_f,
           count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le_m
    FROM measured
), scored AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(6 - (5 * le_r + n - 1) // n AS INTEGER) AS r_score,
           CAST((5 * le_f + n - 1) // n AS INTEGER) AS f_score,
           CAST((5 * le_m + n - 1) // n AS INTEGER) AS m_score
    FROM shares
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM scored
