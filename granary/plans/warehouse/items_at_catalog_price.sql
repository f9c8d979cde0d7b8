SELECT item_id, i.product_id, order_day, file_date AS catalog_date, price::DECIMAL(18, 2) AS catalog_price,
       (unit_price - price)::DECIMAL(18, 2) AS price_difference
FROM order_items i
JOIN @valid_orders o ON o.order_id = i.order_id
LEFT JOIN product_feed p ON p.product_id = i.product_id AND file_date <= order_day
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_date DESC, row_id DESC) = 1
