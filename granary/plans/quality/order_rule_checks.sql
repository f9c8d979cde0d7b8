SELECT *,
       status_allowed AND amount_positive AND order_unique AND customer_exists AND product_exists
           AND delivery_after_order AND not_in_future AS all_valid
FROM (
    SELECT row_id,
           coalesce(status IN ('completed', 'pending', 'processing', 'shipped', 'delivered', 'cancelled'), false)
               AS status_allowed,
           coalesce(amount > 0, false) AS amount_positive,
           count(*) OVER (PARTITION BY order_id) = 1 AS order_unique,
           coalesce(customer_id IN (SELECT customer_id FROM customers_raw), false) AS customer_exists,
           coalesce(product_id IN (SELECT product_id FROM product_feed), false) AS product_exists,
           coalesce(delivery_date IS NULL OR @iso_date(delivery_date) > @iso_date(order_date), false)
               AS delivery_after_order,
           coalesce(@iso_date(order_date) <= DATE '2025-07-01', false) AS not_in_future
    FROM orders_raw
)
