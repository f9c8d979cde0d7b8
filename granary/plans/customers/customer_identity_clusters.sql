WITH RECURSIVE memberships AS (
    SELECT row_id, unnest([email_key, phone_key]) AS match_key FROM @account_match_keys
), links AS (
    SELECT DISTINCT a.row_id, b.row_id AS other FROM memberships a JOIN memberships b USING (match_key)
), reached (row_id, origin) AS (
    SELECT row_id, row_id FROM customers_text ANTI JOIN (FROM links WHERE other < row_id) USING (row_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (row_id)
)
SELECT row_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY row_id
