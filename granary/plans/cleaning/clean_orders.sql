WITH typed AS (
    SELECT row_id, order_id, customer_id,
           coalesce(amount, (avg(amount) OVER ())::DECIMAL(18, 8))::DECIMAL(18, 2) AS amount,
           coalesce(lower(@strip(status)), 'unknown') AS status,
           @iso_date(order_date) AS order_date, @iso_date(delivery_date) AS delivery_date
    FROM orders_raw
)
SELECT * REPLACE (CASE WHEN delivery_date < order_date THEN NULL ELSE delivery_date END AS delivery_date)
FROM typed
WHERE coalesce(amount, 0) >= 0 AND customer_id IN (SELECT customer_id FROM customers_raw)
