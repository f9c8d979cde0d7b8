-- The landed payloads, with a document where the body is valid JSON.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM raw_payloads
