WITH entries AS (
    SELECT order_date::DATE AS business_date, 1 AS was_read,
           CASE WHEN total_amount NOT BETWEEN 0 AND 1000000
                  OR status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
                THEN 1 END AS is_invalid
    FROM shop_orders
    UNION ALL BY NAME
    SELECT order_day AS business_date, order_id FROM @valid_orders
    UNION ALL BY NAME
    SELECT order_day AS business_date, item_id FROM order_items JOIN @valid_orders USING (order_id)
    UNION ALL BY NAME
    SELECT order_day AS business_date, total_price FROM @sold_lines
    UNION ALL BY NAME
    SELECT feedback_date::DATE AS business_date, feedback_id FROM feedback_docs
)
SELECT business_date, count(was_read) AS rows_read, count(is_invalid) AS rows_invalid,
       count(order_id) AS orders_loaded, count(total_price) AS facts_loaded,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS fact_revenue,
       count(item_id) - count(total_price) AS items_skipped, count(feedback_id) AS feedback_read
FROM entries
WHERE business_date IS NOT NULL
GROUP BY ALL
