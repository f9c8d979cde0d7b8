SELECT order_day AS analytics_date,
       count(DISTINCT customer_id) FILTER (order_day = first_day) AS new_customers,
       count(DISTINCT customer_id) FILTER (order_day > first_day) AS returning_customers,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, min(order_day) OVER (PARTITION BY customer_id) AS first_day FROM @valid_orders)
GROUP BY ALL
