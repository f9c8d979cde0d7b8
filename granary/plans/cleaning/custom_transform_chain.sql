SELECT *, coalesce(discount_percent > 0, false) AS is_discounted
FROM (
    SELECT row_id, unnest(['ordered', 'delivered']) AS milestone,
           unnest([@iso_date(order_date), @iso_date(delivery_date)]) AS milestone_date,
           (price * quantity - amount) / nullif(price * quantity, 0) * 100 AS discount_percent
    FROM orders_raw
)
WHERE milestone_date IS NOT NULL
