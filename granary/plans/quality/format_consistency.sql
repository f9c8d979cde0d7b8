SELECT column_name, count(*) AS total_rows, count(*) FILTER (fits) AS consistent_rows,
       consistent_rows / total_rows AS consistency
FROM (
    SELECT regexp_matches(email, '^[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]') AS email,
           regexp_matches(phone, '^\+7[0-9]{10}') AS phone,
           regexp_matches(COLUMNS(['registration_date', 'last_purchase_date']), '^[0-9]{4}-[0-9]{2}-[0-9]{2}'),
           regexp_matches(COLUMNS(['total_purchases', 'total_amount_spent', 'age']), '^[0-9]')
    FROM customers_text
) UNPIVOT INCLUDE NULLS (fits FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
