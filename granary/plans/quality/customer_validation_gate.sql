WITH flags AS (
    SELECT row_id, @is_email(email) AS valid_email,
           coalesce(regexp_full_match(phone, '\+7[0-9]{10}'), false) AS valid_phone,
           coalesce(age BETWEEN 0 AND 120, false) AS valid_age_range,
           customer_id IS NOT NULL AND email IS NOT NULL AND full_name IS NOT NULL AS required_fields,
           count(*) OVER (PARTITION BY customer_id) = 1 AS unique_id,
           coalesce(age >= 18, true) AS is_adult,
           coalesce(city IN ('Moscow', 'SPB', 'Kazan', 'Ekaterinburg', 'Novosibirsk'), true) AS valid_city,
           @is_email(email) AS has_valid_email
    FROM customers_raw
), outcomes AS (
    SELECT if(check_name IN ('is_adult', 'valid_city', 'has_valid_email'), 'business', 'domain') AS level, *
    FROM flags UNPIVOT (passed FOR check_name IN (COLUMNS(* EXCLUDE (row_id))))
), rates AS (
    SELECT level, check_name, count(*) FILTER (passed) AS valid_records,
           count(*) FILTER (NOT passed) AS invalid_records, avg(passed::INT) AS pass_rate
    FROM (FROM outcomes UNION ALL SELECT level, row_id, 'all', bool_and(passed) FROM outcomes GROUP BY ALL)
    GROUP BY ALL
)
SELECT *,
       0.3 + sum(pass_rate * if(level = 'domain', 0.4, 0.3)) FILTER (check_name = 'all') OVER () AS quality_score,
       if(min(pass_rate) FILTER (check_name = 'all') OVER () > 0.8, 'PASSED', 'FAILED') AS gate_status
FROM rates
