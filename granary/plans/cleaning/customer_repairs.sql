-- Each raw customer with their errors, repaired values and outcome.
WITH repaired AS (
    SELECT *,
           concat_ws(',',
                     CASE WHEN NOT @is_email(email) AND contains(email, '@') THEN 'email_format' END,
                     CASE WHEN email IS NULL OR NOT contains(email, '@') THEN 'email_invalid' END,
                     CASE WHEN age NOT BETWEEN 0 AND 120 THEN 'age_outlier' END,
                     CASE WHEN age IS NULL THEN 'age_missing' END) AS errors,
           CASE WHEN @is_email(email) THEN email ELSE lower(@strip(email)) END AS new_email,
           coalesce(age, median(age) OVER ())::DOUBLE AS new_age,
           @phone(phone) AS new_phone
    FROM customers_raw
)
SELECT *,
       CASE WHEN errors = '' THEN 'clean'
            WHEN @is_email(new_email) AND new_age BETWEEN 0 AND 120 THEN 'fixed' ELSE 'quarantined' END AS outcome
FROM repaired
