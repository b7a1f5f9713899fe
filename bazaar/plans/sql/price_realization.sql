SELECT f.product_id, count(*) AS items,
       avg(CAST(f.original_unit_price AS DOUBLE) / CAST(p.unit_price AS DOUBLE)) AS mean_ratio,
       count(*) FILTER (WHERE f.original_unit_price < p.unit_price) AS below_catalog,
       count(*) FILTER (WHERE f.original_unit_price > p.unit_price) AS above_catalog
FROM fact f JOIN current_products p ON f.product_id = p.product_id
WHERE f.currency_code = p.currency_code AND p.unit_price > 0
GROUP BY 1
