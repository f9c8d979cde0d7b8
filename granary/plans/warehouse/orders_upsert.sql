SELECT order_id, customer_id, order_date, total_amount::DECIMAL(18, 2) AS total_amount, status, payment_method,
       min(extracted_at) OVER (PARTITION BY order_id) AS first_loaded_at, extracted_at AS updated_at
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
