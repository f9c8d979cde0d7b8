WITH sales AS @sold_lines, labelled AS (
    SELECT 'country' AS panel, country AS label, NULL::BIGINT AS id, * FROM sales
    UNION ALL SELECT 'category', category, NULL, * FROM sales
    UNION ALL SELECT 'customer', customer_id::VARCHAR, customer_id, * FROM sales
    UNION ALL SELECT 'product', product_id::VARCHAR, product_id, * FROM sales
)
SELECT panel, label, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
       sum(total_price)::DECIMAL(18, 2) AS revenue
FROM labelled
GROUP BY panel, label, id
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY panel ORDER BY sum(total_price) DESC, id) <= 10
