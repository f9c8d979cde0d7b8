SELECT *
FROM (
    SELECT row_id, unnest(['email_cleaned', 'age_filled', 'phone_cleaned']) AS fix, customer_id,
           unnest([email, printf('%.1f', age::DOUBLE), phone]) AS old_value,
           unnest([new_email, printf('%.1f', new_age), new_phone]) AS new_value
    FROM @customer_repairs
    WHERE outcome <> 'quarantined'
)
WHERE old_value IS DISTINCT FROM new_value
