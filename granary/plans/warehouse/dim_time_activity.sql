SELECT (100 * h + m)::INT AS time_key, h::INT AS hour, m::INT AS minute,
       CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN h BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END AS time_of_day,
       h BETWEEN 9 AND 18 AS is_business_hours,
       count(order_id) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM (SELECT range // 60 AS h, range % 60 AS m FROM range(1440))
LEFT JOIN @valid_orders ON hour(order_date) = h AND minute(order_date) = m
GROUP BY h, m
