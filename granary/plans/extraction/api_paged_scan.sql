WITH RECURSIVE pages AS (
    SELECT request_id, page_no, coalesce(@json_list(document), @json_list(document->'/data')) AS records
    FROM @parsed_payloads
    WHERE source_name = 'users' AND request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, page_no ORDER BY payload_id DESC) = 1
), visited AS (
    FROM pages WHERE page_no = 1
    UNION ALL
    SELECT p.*
    FROM visited v JOIN pages p ON p.request_id = v.request_id AND p.page_no = v.page_no + 1
    WHERE len(v.records) >= 100
)
SELECT request_id, page_no, item_no::INT AS item_no, @json_integer(person->'/id') AS user_id,
       @json_string(person->'/email') AS email, @json_string(person->'/name') AS full_name
FROM (SELECT request_id, page_no, unnest(records) AS person, generate_subscripts(records, 1) AS item_no FROM visited)
