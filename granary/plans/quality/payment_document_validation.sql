WITH fields (position, name, path, types, is_required) AS (
    VALUES (1, 'payment_id', '', ['VARCHAR'], true),
           (2, 'order_id', '', ['BIGINT', 'UBIGINT'], true),
           (3, 'amount', '/$numberDecimal', ['VARCHAR'], true),
           (4, 'payment_date', '/$date', ['VARCHAR'], true),
           (5, 'status', '', ['VARCHAR'], true),
           (6, 'created_at', '/$date', ['VARCHAR'], false),
           (7, 'updated_at', '/$date', ['VARCHAR'], false)
), faults AS (
    SELECT payload_id, position,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN if(position = 1, 'not_object', NULL)
                WHEN json_type(document, '/' || name) IS NULL THEN if(is_required, name || ':missing', NULL)
                WHEN list_contains(types, json_type(document, '/' || name || path)) THEN NULL
                ELSE name || ':type' END AS fault
    FROM @parsed_payloads JOIN fields ON source_name = 'payments'
)
SELECT payload_id, count(fault) = 0 AS is_valid, coalesce(string_agg(fault, ',' ORDER BY position), '') AS violations
FROM faults
GROUP BY payload_id
