-- Each product as its newest catalogue file lists it.
SELECT product_id, nullif(product_name, '') AS product_name, nullif(category, '') AS category, price
FROM product_feed
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_date DESC, row_id DESC) = 1
