WITH states AS (
    SELECT *, [first_name, last_name, email, phone, address, city, country] AS details FROM shop_customers
)
SELECT customer_id, first_name, last_name, email, phone, address, city, country,
       if(copied IS NULL, 'new', 'changed') AS change
FROM (
    SELECT *,
           arg_max(details, extracted_at) FILTER (extracted_at < TIMESTAMP '2025-04-01')
               OVER (PARTITION BY customer_id) AS copied
    FROM states
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
)
WHERE details IS DISTINCT FROM copied
