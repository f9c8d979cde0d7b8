SELECT payload_id, source_name, extraction_date::DATE AS landing_date,
       if(document IS NULL, 'rejected', 'landed') AS status,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_array_length(document)
            WHEN json_type(document, '/data') = 'ARRAY' THEN json_array_length(document, '/data')
            ELSE (json_type(document) = 'OBJECT')::INT END::INT AS records_count
FROM @parsed_payloads
WHERE source_type = 'api'
