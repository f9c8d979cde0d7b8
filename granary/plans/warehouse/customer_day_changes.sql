-- Each customer's normalised state per day, and how it compares with their previous one.
WITH states AS (
    SELECT customer_id, first_name, last_name,
           nullif(lower(@strip(c.email)), '') AS email,
           nullif(@digits(c.phone), '') AS phone,
           nullif(@title(stripped_city), '') AS city,
           nullif(upper(@strip(c.country)), '') AS country,
           customer_segment, extracted_at::DATE AS effective_date
    FROM (SELECT *, @strip(city) AS stripped_city FROM shop_customers) c
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at::DATE ORDER BY extracted_at DESC) = 1
)
SELECT *,
       CASE WHEN row_number() OVER days = 1 THEN 'inserted'
            WHEN lag([email, phone, city, country]) OVER days IS DISTINCT FROM [email, phone, city, country]
            THEN 'updated'
            ELSE 'unchanged' END AS change
FROM states
WINDOW days AS (PARTITION BY customer_id ORDER BY effective_date)
