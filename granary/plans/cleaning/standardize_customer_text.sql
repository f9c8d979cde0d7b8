WITH cut AS (
    SELECT *, @strip(full_name) AS name, string_split(name, ' ') AS parts FROM customers_raw
)
SELECT row_id, upper(name) AS name_upper,
       regexp_replace(lower(full_name), '[\t-\r\x{85}\pZ]', '', 'g') AS name_compact,
       regexp_replace(full_name, '[^a-zA-Z0-9\t-\r\x{85}\pZ]', '', 'g') AS name_ascii,
       @strip(parts[1]) AS first_part, @strip(parts[2]) AS second_part,
       coalesce(full_name || ', ' || city, full_name, city) AS label
FROM cut
