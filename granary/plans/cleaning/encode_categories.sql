WITH coded AS (
    SELECT row_id,
           CASE WHEN product_name IS NOT NULL THEN dense_rank() OVER (ORDER BY product_name) - 1 END AS name_code,
           CASE WHEN category IS NOT NULL THEN dense_rank() OVER (ORDER BY category) - 1 END AS category_code,
           count(DISTINCT category) OVER () AS width
    FROM product_feed
)
SELECT row_id, name_code, category_code,
       [(code IS NOT DISTINCT FROM category_code)::INT FOR code IN range(width)] AS category_onehot
FROM coded
