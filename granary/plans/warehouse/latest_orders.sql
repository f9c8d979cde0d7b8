-- The latest state of each order, valid or not.
SELECT *
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
