WITH firsts AS (
    FROM product_feed QUALIFY row_number() OVER (PARTITION BY file_date, product_id ORDER BY row_id) = 1
), mapped AS (
    SELECT *, @strip(product_name) AS name,
           CASE WHEN category IN ('electronics', 'ELECTRONICS', 'электроника') THEN 'Electronics'
                WHEN category IN ('home', 'HOME') THEN 'Home'
                WHEN category = 'office' THEN 'Office'
                WHEN category = 'sports' THEN 'Sports' ELSE category END AS unified
    FROM firsts
    WHERE price IS NULL OR price > 0
)
SELECT row_id, file_date, product_id, @title(name) AS product_name, coalesce(unified, 'Uncategorized') AS category,
       coalesce(price::DOUBLE,
                CASE WHEN unified IS NOT NULL THEN median(price::DOUBLE) OVER (PARTITION BY unified) END) AS price,
       CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END AS stock_quantity
FROM mapped
