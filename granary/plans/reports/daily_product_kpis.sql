WITH sales AS (
    FROM order_items JOIN @valid_orders USING (order_id) LEFT JOIN @current_products USING (product_id)
)
SELECT order_day AS analytics_date, sum(quantity)::BIGINT AS total_products_sold,
       (SELECT category FROM sales s WHERE s.order_day = day.order_day AND category IS NOT NULL
        GROUP BY category ORDER BY sum(s.total_price) DESC, category LIMIT 1) AS top_category,
       (SELECT product_name FROM sales s WHERE s.order_day = day.order_day AND product_name IS NOT NULL
        GROUP BY product_name ORDER BY sum(s.total_price) DESC, product_name LIMIT 1) AS top_product
FROM sales AS day
GROUP BY order_day
