-- The pages that each catalogue call walks through with three attempts. One that was never tried has no outcome.
WITH RECURSIVE parsed AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_no ORDER BY reply_id) AS tries,
           CASE WHEN status_code // 100 = 2 AND status_code <> 204 AND json_valid(body) THEN body::JSON END AS document
    FROM api_replies WHERE page_no >= 1
), judged AS (
    SELECT request_id, page_no, tries, coalesce(@json_list(document), @json_list(document->'/data')) AS records,
           CASE WHEN status_code IN (204, 404) THEN 'missing'
                WHEN status_code BETWEEN 300 AND 499 AND status_code NOT IN (408, 429) THEN 'refused'
                WHEN records IS NULL THEN 'failed' ELSE 'fetched' END AS outcome
    FROM parsed WHERE tries <= 3
), pages AS (
    FROM judged WINDOW page AS (PARTITION BY request_id, page_no)
    QUALIFY tries = coalesce(min(tries) FILTER (outcome <> 'failed') OVER page, max(tries) OVER page)
), reached AS (
    SELECT DISTINCT request_id, 1 AS page_no FROM pages
    UNION ALL
    SELECT request_id, page_no + 1 FROM reached JOIN pages USING (request_id, page_no) WHERE len(records) >= 100
)
FROM reached LEFT JOIN pages USING (request_id, page_no)
