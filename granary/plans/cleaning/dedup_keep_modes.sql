SELECT row_id, order_id,
       row_id = min(row_id) OVER (PARTITION BY order_id) AS keep_first,
       row_id = max(row_id) OVER (PARTITION BY order_id) AS keep_last,
       count(*) OVER (PARTITION BY order_id) = 1 AS keep_unique,
       row_id = min(row_id) OVER (PARTITION BY order_id, customer_id, product_id, quantity, price, amount, status,
                                               order_date, delivery_date) AS keep_distinct
FROM orders_raw
