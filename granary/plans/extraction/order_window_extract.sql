WITH orders AS (
    FROM @latest_orders WHERE order_date >= TIMESTAMP '2025-03-01' AND order_date < TIMESTAMP '2025-04-01'
)
SELECT 'order' AS entity, order_id AS entity_id FROM orders
UNION SELECT 'customer', customer_id FROM orders SEMI JOIN shop_customers USING (customer_id)
UNION SELECT 'item', item_id FROM orders JOIN order_items USING (order_id)
