WITH firsts AS (
    FROM customers_raw QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1
), aged AS (
    SELECT * REPLACE (coalesce(age, median(age) OVER ())::DOUBLE AS age) FROM firsts
)
SELECT row_id, customer_id, lower(@strip(email)) AS email, full_name, age, coalesce(city, 'Unknown') AS city,
       CASE WHEN gender IN ('M', 'Male', 'М', 'м') THEN 'male'
            WHEN gender IN ('F', 'Female', 'Ж', 'ж') THEN 'female' ELSE gender END AS gender,
       @phone(phone) AS phone, registration_date
FROM aged
WHERE age BETWEEN 0 AND 120
