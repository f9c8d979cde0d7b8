SELECT row_id, customer_id,
       (email IS NOT NULL)::INT + (age IS NOT NULL)::INT + (city IS NOT NULL)::INT AS filled_fields,
       @is_email(email)::INT + coalesce(age BETWEEN 0 AND 120, false)::INT AS passed_rules,
       100 * (filled_fields / 3 + passed_rules / 2) / 2 AS quality_score
FROM customers_raw
