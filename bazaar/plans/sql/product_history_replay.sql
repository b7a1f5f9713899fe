SELECT product_id, product_name, category, unit_price, currency_code, valid_from, valid_to FROM product_history
