SELECT year(ordered)::INT AS order_year, month(ordered)::INT AS order_month, count(order_id) AS order_id_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_sum, avg(price) AS price_mean,
       coalesce(sum(quantity * price::DECIMAL(21, 2)), 0)::DECIMAL(31, 2) AS total_check_sum
FROM (SELECT *, @iso_date(order_date) AS ordered FROM orders_raw)
WHERE ordered IS NOT NULL
GROUP BY ALL
