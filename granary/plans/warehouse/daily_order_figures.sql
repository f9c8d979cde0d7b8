-- The order figures of each day that has valid orders.
SELECT order_day AS analytics_date, count(*) AS total_orders, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       (((sum(total_amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_order_value,
       count(*) FILTER (status = 'pending') AS orders_pending,
       count(*) FILTER (status = 'processing') AS orders_processing,
       count(*) FILTER (status = 'shipped') AS orders_shipped,
       count(*) FILTER (status = 'delivered') AS orders_delivered,
       count(*) FILTER (status = 'cancelled') AS orders_cancelled,
       count(DISTINCT customer_id) AS unique_customers
FROM @valid_orders
GROUP BY order_day
