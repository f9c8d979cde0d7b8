SELECT customer_id, email, first_name || ' ' || last_name AS full_name, count(order_id) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_amount
FROM @latest_customers LEFT JOIN @latest_orders USING (customer_id)
GROUP BY ALL
