SELECT email, customer_id, first_name, last_name, city, extracted_at AS inserted_at
FROM shop_customers
QUALIFY row_number() OVER (PARTITION BY email ORDER BY extracted_at, customer_id) = 1
