-- The order lines that become facts, with their order, customer version and current product.
SELECT i.*, o.order_date, o.order_day, o.status, o.payment_method, c.*, p.product_key, p.category, p.price
FROM order_items i
JOIN @valid_orders o ON o.order_id = i.order_id
JOIN @dim_customers_load c
  ON c.customer_id = o.customer_id AND o.order_day BETWEEN c.effective_date AND c.expiration_date
JOIN @dim_products_load p ON p.product_id = i.product_id AND p.is_current
WHERE year(o.order_day) BETWEEN 2020 AND 2030
