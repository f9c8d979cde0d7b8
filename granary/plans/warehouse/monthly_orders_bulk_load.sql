SELECT strftime(day, '%Y-%m') AS order_month, count(*) AS records_loaded, count(*) AS distinct_ids,
       sum(quantity)::BIGINT AS quantity_sum, sum(amount)::DECIMAL(18, 2) AS amount_sum,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT customer_id, product_id, quantity, amount, status, @iso_date(order_date) AS day FROM orders_raw)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
