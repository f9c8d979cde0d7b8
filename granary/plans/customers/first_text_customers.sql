-- The first row of each id in the all-text customer table, stripped.
WITH stripped AS (
    SELECT row_id, column_name, nullif(@strip(cell), '') AS cell
    FROM customers_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, created_at))))
)
FROM stripped PIVOT (
    first(cell) FOR column_name IN (
        'customer_id', 'first_name', 'last_name', 'email', 'phone', 'registration_date', 'last_purchase_date',
        'total_purchases', 'total_amount_spent', 'age', 'city', 'country'
    )
)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1
