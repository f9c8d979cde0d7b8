WITH states AS (
    SELECT DISTINCT customer_id, extracted_at AS valid_from, email, phone, city, country FROM shop_customers
), changes AS (
    SELECT *
    FROM states
    QUALIFY lag([email, phone, city, country]) OVER (PARTITION BY customer_id ORDER BY valid_from)
            IS DISTINCT FROM [email, phone, city, country]
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, email, phone, city, country
FROM changes
