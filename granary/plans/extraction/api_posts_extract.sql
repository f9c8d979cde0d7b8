WITH contents AS (
    SELECT payload_id, if(json_exists(document, '/data'), document->'/data', document) AS content,
           coalesce(@json_list(content), [content]) AS records
    FROM @parsed_payloads
    WHERE source_name = 'posts' AND document IS NOT NULL
)
SELECT payload_id, item_no::INT AS item_no, @json_integer(post->'/id') AS post_id,
       @json_integer(post->'/userId') AS user_id, @json_string(post->'/title') AS title,
       @json_string(post->'/body') AS post_body, @json_string(post) AS scalar_text
FROM (SELECT payload_id, unnest(records) AS post, generate_subscripts(records, 1) AS item_no FROM contents)
