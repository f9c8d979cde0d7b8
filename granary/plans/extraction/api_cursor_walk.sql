WITH RECURSIVE pages AS (
    SELECT request_id, page_cursor, payload_id, json_array_length(document, '/data')::INT AS records,
           coalesce(nullif(@json_string(document->'/next_cursor'), ''), nullif(@json_string(document->'/next'), ''))
               AS token
    FROM @parsed_payloads
    WHERE source_name = 'posts' AND request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, page_cursor ORDER BY payload_id DESC) = 1 AND records > 0
), walk AS (
    SELECT *, [payload_id] AS trail FROM pages WHERE page_cursor IS NULL
    UNION ALL
    SELECT p.*, list_append(w.trail, p.payload_id)
    FROM walk w JOIN pages p ON p.request_id = w.request_id AND p.page_cursor = w.token
    WHERE NOT list_contains(w.trail, p.payload_id)
)
SELECT request_id, len(trail)::INT AS step, payload_id, records,
       (sum(records) OVER (PARTITION BY request_id ORDER BY len(trail)))::BIGINT AS records_so_far
FROM walk
