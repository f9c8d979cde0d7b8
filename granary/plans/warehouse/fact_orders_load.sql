SELECT item_id, order_id, customer_key, product_key, email AS customer_email, price AS catalog_price,
       strftime(order_date, '%Y%m%d')::INT AS date_key, strftime(order_date, '%H%M')::INT AS time_key,
       quantity, unit_price::DECIMAL(18, 2) AS unit_price, total_price::DECIMAL(18, 2) AS total_amount,
       nullif(status[:50], '') AS order_status, nullif(payment_method[:50], '') AS payment_method
FROM @sold_lines
