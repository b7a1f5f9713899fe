SELECT customer_id, customer_name, country_code, customer_segment, valid_from, valid_to FROM customer_history
