WITH quartiles AS (
    SELECT *, quantile_cont(amount::DECIMAL(18, 6), 0.25) OVER () AS q1,
              quantile_cont(amount::DECIMAL(18, 6), 0.75) OVER () AS q3
    FROM orders_raw
)
SELECT row_id, order_id, amount::DECIMAL(18, 2) AS amount,
       (q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_fence, (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_fence
FROM quartiles
WHERE amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
