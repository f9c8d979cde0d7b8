SELECT (row_number() OVER (ORDER BY sum(total_price) DESC, city NULLS LAST))::INT AS city_rank, city,
       count(DISTINCT order_id) AS order_count, sum(total_price)::DECIMAL(18, 2) AS revenue
FROM @sold_lines
WHERE is_current
GROUP BY city
QUALIFY city_rank <= 10
