, per AS (
    SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, customer_id,
           count(DISTINCT order_id) AS n
    FROM fact GROUP BY 1, 2
)
SELECT order_month, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST((20000 * count(*) FILTER (WHERE n >= 2) + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) * 0.01
           AS repeat_rate_pct
FROM per GROUP BY 1
