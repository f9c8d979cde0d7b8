SELECT DISTINCT event_id, user_id, event_type, event_timestamp, event_timestamp::DATE AS event_day, page,
                session_id, metadata.browser, metadata.device, metadata.country
FROM web_events
