SELECT customer_id, first_name, last_name, lower(email) AS email, phone,
       @mixed_date(registration_date) AS registration_date, @mixed_date(last_purchase_date) AS last_purchase_date,
       TRY_CAST(regexp_extract(total_purchases, '^(-?[0-9]+)(\.0+)?$', 1) AS INT) AS total_purchases,
       TRY_CAST(regexp_extract(total_amount_spent, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 2)) AS total_amount_spent,
       TRY_CAST(regexp_extract(age, '^(-?[0-9]+)(\.0+)?$', 1) AS INT) AS age,
       city, country
FROM @first_text_customers
QUALIFY email IS NULL OR row_number() OVER (PARTITION BY lower(email) ORDER BY row_id) = 1
