SELECT item_id, i.order_id, i.product_id,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN NOT EXISTS (FROM shop_customers c
                             WHERE c.customer_id = o.customer_id AND c.extracted_at::DATE <= o.order_day)
            THEN 'no_customer_version'
            WHEN NOT EXISTS (FROM product_feed p WHERE p.product_id = i.product_id) THEN 'no_product'
            WHEN year(o.order_day) NOT BETWEEN 2020 AND 2030 THEN 'no_date' END AS reason
FROM order_items i
LEFT JOIN @valid_orders o ON o.order_id = i.order_id
WHERE reason IS NOT NULL
