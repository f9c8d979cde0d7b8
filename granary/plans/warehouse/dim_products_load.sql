WITH states AS (
    SELECT product_id, nullif(product_name, '') AS product_name, nullif(category, '') AS category, price, file_date
    FROM product_feed
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, file_date ORDER BY row_id DESC) = 1
), changes AS (
    SELECT *
    FROM states
    QUALIFY lag([product_name, category, price::VARCHAR]) OVER (PARTITION BY product_id ORDER BY file_date)
            IS DISTINCT FROM [product_name, category, price::VARCHAR]
)
SELECT row_number() OVER (ORDER BY file_date, product_id) AS product_key,
       product_id, product_name, category, NULL::VARCHAR AS subcategory, price::DECIMAL(18, 2) AS price,
       NULL::DECIMAL(18, 2) AS cost, file_date AS effective_date,
       coalesce(lead(file_date) OVER days - 1, DATE '9999-12-31') AS expiration_date,
       lead(file_date) OVER days IS NULL AS is_current
FROM changes
WINDOW days AS (PARTITION BY product_id ORDER BY file_date)
