SELECT row_number() OVER (ORDER BY effective_date, customer_id) AS customer_key,
       * EXCLUDE (change),
       coalesce(lead(effective_date) OVER days - 1, DATE '9999-12-31') AS expiration_date,
       lead(effective_date) OVER days IS NULL AS is_current
FROM @customer_day_changes
WHERE change <> 'unchanged'
WINDOW days AS (PARTITION BY customer_id ORDER BY effective_date)
