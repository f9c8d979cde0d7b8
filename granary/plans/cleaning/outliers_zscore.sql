SELECT row_id, order_id, amount::DECIMAL(18, 2) AS amount,
       (amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0) AS z_score
FROM orders_raw
WHERE amount IS NOT NULL
QUALIFY z_score IS NULL OR abs(z_score) <= 1.5
