SELECT md5(customer_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS customer_sk,
       customer_id, customer_name, country_code, customer_segment, valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, valid_to IS NULL AS is_current
FROM customer_history
