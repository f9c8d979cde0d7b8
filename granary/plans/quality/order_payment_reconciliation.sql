WITH documents AS (
    SELECT payload_id, @json_string(document->'/_id/$oid') AS doc_id, @json_integer(document->'/order_id') AS order_id,
           @json_string(document->'/amount/$numberDecimal') AS amount, @json_string(document->'/status') AS status,
           try_strptime(@json_string(document->'/updated_at/$date'),
                        ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS updated_at
    FROM @parsed_payloads WHERE source_name = 'payments'
), latest AS (
    FROM documents WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC NULLS LAST, payload_id DESC) = 1
), payments AS (
    SELECT order_id, sum(amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS paid_amount, count(*) AS payments
    FROM latest
    WHERE status = 'completed' AND order_id IS NOT NULL AND regexp_full_match(amount, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
    GROUP BY order_id
), items AS (
    SELECT order_id, sum(total_price)::DECIMAL(18, 2) AS items_amount FROM order_items GROUP BY order_id
), orders AS (
    SELECT order_id, total_amount::DECIMAL(18, 2) AS order_amount FROM @latest_orders
)
SELECT order_id, order_amount, items_amount, paid_amount, coalesce(payments, 0) AS payment_count,
       coalesce(order_amount = items_amount, false) AS items_match,
       CASE WHEN order_amount IS NULL THEN 'no_order' WHEN paid_amount IS NULL THEN 'unpaid'
            WHEN paid_amount < order_amount THEN 'underpaid' WHEN paid_amount = order_amount THEN 'paid'
            ELSE 'overpaid' END AS payment_state
FROM orders FULL JOIN items USING (order_id) FULL JOIN payments USING (order_id)
