SELECT event_timestamp::DATE AS analytics_date,
       count(DISTINCT event_id) FILTER (event_type = 'page_view') AS total_page_views,
       count(DISTINCT user_id) AS unique_visitors,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       buyers / greatest(unique_visitors, 1) AS conversion_rate
FROM web_events
WHERE event_timestamp IS NOT NULL
GROUP BY analytics_date
