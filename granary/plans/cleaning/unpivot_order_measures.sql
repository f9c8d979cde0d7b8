SELECT row_id, unnest(['quantity', 'price', 'amount']) AS measure, order_id,
       unnest([quantity::DECIMAL(18, 2), price, amount]) AS measure_value
FROM orders_raw
