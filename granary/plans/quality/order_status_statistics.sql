SELECT status, count(*) AS row_count, count(amount) AS amount_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_sum, avg(amount) AS amount_mean,
       min(amount) AS amount_min, max(amount) AS amount_max,
       (max(amount) - min(amount))::DECIMAL(18, 2) AS amount_range,
       list(amount ORDER BY amount NULLS LAST)[count(amount) // 2 + 1] AS amount_median,
       stddev_pop(amount) AS amount_std
FROM (SELECT status, amount::DECIMAL(18, 2) AS amount FROM orders_raw)
GROUP BY ROLLUP (status)
HAVING status IS NOT NULL OR grouping(status) = 1
