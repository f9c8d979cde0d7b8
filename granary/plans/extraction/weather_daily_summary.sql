WITH responses AS (
    SELECT source_name, document, extraction_date::DATE AS summary_date,
           if(source_name = 'weather_current', @json_string(document->'/name'), @json_string(document->'/city/name'))
               AS city
    FROM @parsed_payloads
    WHERE source_name IN ('weather_current', 'weather_forecast')
    QUALIFY row_number() OVER (PARTITION BY source_name, city, summary_date ORDER BY payload_id DESC) = 1
), forecasts AS (
    SELECT city, summary_date, min(@json_number(entry->'/main/temp')) AS min_temperature,
           max(@json_number(entry->'/main/temp')) AS max_temperature,
           avg(@json_number(entry->'/main/humidity')) AS avg_humidity
    FROM (SELECT *, unnest(@json_list(document->'/list')) AS entry FROM responses)
    WHERE source_name = 'weather_forecast'
    GROUP BY ALL
)
SELECT city, summary_date, @json_number(document->'/main/temp') AS current_temperature,
       min_temperature, max_temperature, avg_humidity,
       @json_string(document->'$.weather[0].description') AS description,
       coalesce(current_temperature < 0, false) AS frost_alert,
       coalesce(@json_number(document->'/main/humidity') > 80, false) AS humidity_alert,
       coalesce(@json_number(document->'/wind/speed') > 10, false) AS wind_alert
FROM responses LEFT JOIN forecasts USING (city, summary_date)
WHERE source_name = 'weather_current' AND city IS NOT NULL
