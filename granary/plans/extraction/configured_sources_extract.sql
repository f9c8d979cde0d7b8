WITH stamps (source_name, stamp) AS (
    SELECT 'order_items', created_at FROM order_items
    UNION ALL SELECT 'web_events', event_timestamp FROM web_events WHERE event_type = 'purchase'
    UNION ALL SELECT 'feedback_docs', feedback_date FROM feedback_docs
), runs AS (
    SELECT *, unnest(['order_items', 'web_events', 'feedback_docs']) AS source_name
    FROM (VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2025-01-01'), (2, TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01'),
                 (3, TIMESTAMP '2025-04-01', TIMESTAMP '2025-07-01')) AS periods (run_no, previous_end, run_end)
)
SELECT run_no, source_name, count(stamp) FILTER (stamp > previous_end AND stamp <= run_end) AS records,
       max(stamp) FILTER (stamp <= previous_end) AS old_bookmark, max(stamp) FILTER (stamp <= run_end) AS new_bookmark
FROM runs LEFT JOIN stamps USING (source_name)
GROUP BY run_no, source_name
