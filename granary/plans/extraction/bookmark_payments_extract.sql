WITH runs (run_no, sees_before) AS (
    VALUES (1, TIMESTAMP '2025-01-01'), (2, TIMESTAMP '2025-04-01'), (3, TIMESTAMP 'infinity')
), seen AS (
    SELECT run_no, payload_id, @json_string(document->'/_id/$oid') AS doc_id,
           @json_string(document->'/payment_id') AS payment_id, @json_integer(document->'/order_id') AS order_id,
           TRY_CAST(@json_string(document->'/amount/$numberDecimal') AS DECIMAL(18, 2)) AS amount,
           try_strptime(@json_string(document->'/payment_date/$date'),
                        ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS payment_date,
           @json_string(document->'/status') AS status,
           try_strptime(@json_string(document->'/updated_at/$date'),
                        ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS updated_at
    FROM runs JOIN @parsed_payloads ON extraction_date < sees_before
    WHERE source_name = 'payments' AND json_type(document) = 'OBJECT'
), first_run AS (
    FROM seen WHERE run_no = 1
), two_runs AS (
    FROM first_run
    UNION ALL
    FROM seen WHERE run_no = 2 AND updated_at > ALL (SELECT max(updated_at) AS b FROM first_run HAVING b IS NOT NULL)
)
FROM two_runs
UNION ALL
FROM seen WHERE run_no = 3 AND updated_at > ALL (SELECT max(updated_at) AS b FROM two_runs HAVING b IS NOT NULL)
