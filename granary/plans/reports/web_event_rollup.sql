SELECT grouped_by, group_value, count(DISTINCT event_id) AS event_count, count(DISTINCT user_id) AS unique_users
FROM (
    SELECT event_id, user_id, unnest(['event_type', 'day', 'device']) AS grouped_by,
           unnest([event_type, strftime(event_timestamp, '%Y-%m-%d'), metadata.device]) AS group_value
    FROM web_events
)
GROUP BY ALL
