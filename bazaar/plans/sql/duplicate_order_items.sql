SELECT order_date, order_item_key, count(*) AS copies, count(DISTINCT _batch_id) AS batches
FROM keyed_lines GROUP BY 1, 2 HAVING count(*) >= 2
