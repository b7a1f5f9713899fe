, per AS (
    SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS order_month,
           sum(quantity * unit_price_azn) AS rev
    FROM fact GROUP BY 1, 2
), flagged AS (
    SELECT *, order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_new FROM per
)
SELECT order_month, count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(sum(rev) FILTER (WHERE is_new) AS DECIMAL(38, 2)) AS new_revenue_azn,
       CAST(sum(rev) FILTER (WHERE NOT is_new) AS DECIMAL(38, 2)) AS returning_revenue_azn
FROM flagged GROUP BY 1
