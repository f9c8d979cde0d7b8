WITH runs (run_no, sees_before) AS (
    VALUES (1, TIMESTAMP '2025-01-01'), (2, TIMESTAMP '2025-04-01'), (3, TIMESTAMP 'infinity')
), seen AS (
    SELECT run_no, order_id, customer_id, order_date, total_amount::DECIMAL(18, 2) AS total_amount, created_at
    FROM runs JOIN shop_orders ON extracted_at < sees_before
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY extracted_at DESC) = 1 AND status <> 'cancelled'
), first_run AS (
    FROM seen WHERE run_no = 1
), two_runs AS (
    FROM first_run
    UNION ALL
    FROM seen WHERE run_no = 2 AND created_at > ALL (SELECT max(created_at) AS b FROM first_run HAVING b IS NOT NULL)
)
FROM two_runs
UNION ALL
FROM seen WHERE run_no = 3 AND created_at > ALL (SELECT max(created_at) AS b FROM two_runs HAVING b IS NOT NULL)
