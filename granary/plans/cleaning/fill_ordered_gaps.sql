WITH series AS (
    SELECT row_id, amount::DECIMAL(18, 2) AS amount, row_number() OVER (ORDER BY row_id) AS x FROM orders_raw
), known AS (
    FROM series WHERE amount IS NOT NULL
)
SELECT s.row_id, a.amount AS amount_forward, b.amount AS amount_backward,
       a.amount + coalesce((b.amount - a.amount) * (s.x - a.x) / nullif(b.x - a.x, 0), 0) AS amount_linear
FROM series s
ASOF LEFT JOIN known a ON s.x >= a.x
ASOF LEFT JOIN known b ON s.x <= b.x
