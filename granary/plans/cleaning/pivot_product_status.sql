SELECT product_id, coalesce(COLUMNS(* EXCLUDE (product_id)), 0)::DECIMAL(18, 2)
FROM (
    SELECT product_id, status, amount
    FROM orders_raw
    WHERE product_id IS NOT NULL
      AND status IN ('completed', 'pending', 'processing', 'shipped', 'delivered', 'cancelled')
)
PIVOT (sum(amount) FOR status IN ('completed', 'pending', 'processing', 'shipped', 'delivered', 'cancelled'))
