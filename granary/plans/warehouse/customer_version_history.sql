SELECT customer_id, effective_date, expiration_date, city,
       CASE WHEN is_current THEN 'Current' ELSE 'Historical' END AS version_status,
       count(*) OVER (PARTITION BY customer_id) AS version_count
FROM @dim_customers_load
QUALIFY version_count > 1
