SELECT year(order_day)::INT AS order_year, city, count(DISTINCT order_id) AS total_orders,
       sum(total_price)::DECIMAL(18, 2) AS total_revenue, avg(total_price) AS avg_line_amount
FROM @sold_lines
GROUP BY ALL
