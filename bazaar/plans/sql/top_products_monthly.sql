, per AS (
    SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, product_id,
           CAST(sum(quantity * unit_price_azn) AS DECIMAL(38, 2)) AS revenue_azn,
           CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
    FROM fact GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY revenue_azn DESC NULLS LAST, product_id) AS rank
    FROM per
)
SELECT r.order_month, CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name, p.category, r.revenue_azn,
       r.units, r.orders
FROM ranked r LEFT JOIN current_products p ON r.product_id = p.product_id
WHERE r.rank <= 10
