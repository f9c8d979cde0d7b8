WITH customers AS (
    SELECT * EXCLUDE (row_id) FROM customers_raw
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers) UNPIVOT INCLUDE NULLS (cell FOR subject IN (COLUMNS(*)))
), metrics AS (
    SELECT 'completeness' AS metric, subject, count(cell) / count(*) AS value FROM cells GROUP BY subject
    UNION ALL
    SELECT 'uniqueness', subject, count(DISTINCT [cell]) / count(*)
    FROM cells WHERE subject IN ('customer_id', 'email') GROUP BY subject
    UNION ALL SELECT 'validity', 'email', avg(@is_email(email)::INT) FROM customers
    UNION ALL SELECT 'validity', 'age', count(*) FILTER (age BETWEEN 0 AND 120) / count(*) FROM customers
    UNION ALL SELECT 'duplicate_rows', 'dataset', count(*) - count(DISTINCT customers) FROM customers
), scores AS (
    SELECT unnest(['report_score', 'weighted_score']), 'dataset',
           unnest([(avg(value) FILTER (metric = 'completeness') + 1
                    - max(value) FILTER (metric = 'duplicate_rows') / (SELECT count(*) FROM customers)) / 2,
                   0.4 * avg(value) FILTER (metric = 'completeness')
                   + 0.3 * max(value) FILTER (metric = 'uniqueness' AND subject = 'customer_id')
                   + 0.3 * avg(value) FILTER (metric = 'validity')])
    FROM metrics
)
SELECT *,
       CASE metric WHEN 'completeness' THEN if(value = 1, 'GOOD', if(value >= 0.8, 'WARN', 'BAD'))
                   WHEN 'validity' THEN if(value >= 0.9, 'GOOD', if(value >= 0.7, 'WARN', 'BAD')) END AS grade
FROM (FROM metrics UNION ALL FROM scores)
