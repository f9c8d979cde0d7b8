-- The latest valid state of each order.
SELECT *, order_date::DATE AS order_day
FROM shop_orders
WHERE order_date IS NOT NULL
  AND total_amount BETWEEN 0 AND 1000000
  AND status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
