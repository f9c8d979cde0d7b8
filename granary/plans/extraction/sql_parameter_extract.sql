SELECT customer_id, email, first_name || ' ' || last_name AS full_name, count(*) AS order_count
FROM @latest_customers JOIN @latest_orders USING (customer_id)
WHERE status = 'delivered' AND created_at > TIMESTAMP '2025-01-01'
GROUP BY ALL
