SELECT row_id, customer_id, min(row_id) OVER (PARTITION BY phone_key) AS master_row_id,
       count(*) OVER (PARTITION BY phone_key) AS group_size
FROM @account_match_keys
WHERE phone_key IS NOT NULL
QUALIFY group_size > 1
