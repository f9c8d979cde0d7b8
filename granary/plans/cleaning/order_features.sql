SELECT row_id, order_id, ordered AS order_date, @iso_date(delivery_date) AS delivery_date,
       (quantity * price::DECIMAL(21, 2))::DECIMAL(21, 2) AS total_check,
       year(ordered)::INT AS order_year, month(ordered)::INT AS order_month,
       coalesce(amount > 1000, false) AS is_large_order,
       CASE WHEN amount < 0 THEN NULL WHEN amount <= 100 THEN 'small' WHEN amount <= 500 THEN 'medium'
            WHEN amount <= 1000 THEN 'large' WHEN amount <= 10000 THEN 'xlarge' END AS amount_category,
       CASE WHEN quantity < 0 THEN NULL WHEN quantity <= 1 THEN 'single' WHEN quantity <= 3 THEN 'few'
            WHEN quantity <= 10 THEN 'many' WHEN quantity <= 100 THEN 'bulk' END AS quantity_category,
       (amount - min(amount) OVER ()) / nullif(max(amount) OVER () - min(amount) OVER (), 0) AS amount_scaled
FROM (SELECT *, @iso_date(order_date) AS ordered FROM orders_raw)
