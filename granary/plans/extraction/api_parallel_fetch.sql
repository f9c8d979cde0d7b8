WITH RECURSIVE tries AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_no ORDER BY reply_id) AS attempts,
           CASE WHEN status_code IS NULL OR status_code = 429 OR status_code BETWEEN 500 AND 599 THEN 'exhausted'
                WHEN status_code BETWEEN 400 AND 499 THEN 'refused'
                WHEN json_valid(body) THEN 'landed' ELSE 'invalid_body' END AS outcome,
           CASE WHEN outcome = 'landed' THEN body::JSON END AS document,
           CASE WHEN json_exists(document, '/data') THEN '/data' ELSE '$' END AS path
    FROM api_replies
), last_tries AS MATERIALIZED (
    SELECT request_id, page_no, attempts, reply_id, status_code, outcome,
           CASE WHEN json_type(document, path) = 'ARRAY' THEN json_array_length(document, path)
                WHEN outcome = 'landed' THEN 1 END::INT AS records
    FROM tries
    WHERE attempts = 3 OR attempts < 3 AND outcome != 'exhausted'
    QUALIFY attempts = min(attempts) OVER (PARTITION BY request_id, page_no)
), fetched AS (
    SELECT DISTINCT request_id, 1 AS page_no FROM api_replies
    UNION ALL
    SELECT request_id, page_no + 1 FROM fetched JOIN last_tries USING (request_id, page_no) WHERE records >= 100
)
SELECT request_id, page_no, coalesce(attempts, 3)::INT AS attempts, reply_id, status_code,
       coalesce(outcome, 'exhausted') AS outcome, records
FROM fetched LEFT JOIN last_tries USING (request_id, page_no)
