WITH orders AS @latest_orders, dates AS (
    SELECT order_date::DATE AS extract_date FROM orders WHERE order_date IS NOT NULL
    UNION SELECT file_date FROM product_feed
), products AS (
    FROM dates LEFT JOIN product_feed ON file_date BETWEEN extract_date - 7 AND extract_date
)
SELECT extract_date, 'orders' AS section, NULL::VARCHAR AS category, count(order_id) AS records,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_amount, coalesce(avg(total_amount), 0) AS avg_amount
FROM dates LEFT JOIN orders ON order_date::DATE = extract_date
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'products', NULL, count(row_id), NULL, NULL FROM products GROUP BY extract_date
UNION ALL
SELECT extract_date, 'category', category, count(*), NULL, NULL
FROM products WHERE category IS NOT NULL GROUP BY extract_date, category
