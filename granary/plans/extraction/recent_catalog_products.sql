WITH files AS (
    SELECT DISTINCT file_date
    FROM product_feed
    WHERE file_date >= (SELECT max(file_date) FROM product_feed) - 7
    ORDER BY file_date DESC
    LIMIT 5
)
SELECT product_id, file_date, product_name, category, price::DECIMAL(18, 2) AS price, stock_quantity,
       coalesce(stock_quantity < 10, false) AS low_stock
FROM product_feed JOIN files USING (file_date)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_date DESC, row_id DESC) = 1
