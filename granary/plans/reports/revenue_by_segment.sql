SELECT customer_segment, count(DISTINCT customer_id) AS customers, sum(total_price)::DECIMAL(18, 2) AS revenue
FROM @sold_lines
GROUP BY ALL
