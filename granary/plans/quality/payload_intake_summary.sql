WITH judged AS (
    SELECT *, request_id IS NOT NULL
              AND count(document) OVER (PARTITION BY request_id, source_name, page_no, page_cursor) > 0 AS is_answered
    FROM @parsed_payloads
)
SELECT source_name, extraction_date::DATE AS landing_date, count(*) AS payloads, count(document) AS valid_bodies,
       count(*) - count(body) AS missing_bodies, count(body) - count(document) AS invalid_bodies,
       count(*) FILTER (document IS NULL AND NOT is_answered) AS lost_bodies,
       CASE WHEN lost_bodies = 0 THEN 'complete' WHEN lost_bodies / payloads <= 0.05 THEN 'degraded'
            ELSE 'failed' END AS status
FROM judged
GROUP BY 1, 2
