WITH kept AS (FROM orders_raw WHERE customer_id IS NOT NULL)
SELECT row_id, customer_id,
       coalesce(amount::DOUBLE, (SELECT avg(amount) FROM orders_raw)) AS amount,
       coalesce(price::DOUBLE, (SELECT median(price::DOUBLE) FROM kept)) AS price,
       coalesce(quantity, (SELECT quantity FROM kept WHERE quantity IS NOT NULL
                           GROUP BY quantity ORDER BY count(*) DESC, quantity LIMIT 1)) AS quantity,
       coalesce(status, 'unknown') AS status
FROM kept
