SELECT order_status, count(*) AS fact_rows FROM fact
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'REFUNDED', 'RETRYED')
GROUP BY 1
