WITH states AS (
    SELECT DISTINCT customer_id, first_name || ' ' || last_name AS customer_name, email, phone, address, city,
                    country, extracted_at AS valid_from
    FROM shop_customers
), changes AS (
    SELECT *
    FROM states
    QUALIFY lag([customer_name, email, phone, address, city, country])
            OVER (PARTITION BY customer_id ORDER BY valid_from)
            IS DISTINCT FROM [customer_name, email, phone, address, city, country]
)
SELECT row_number() OVER (ORDER BY valid_from, customer_id) AS version_id, *,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
