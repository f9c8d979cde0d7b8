SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text))::INT AS value_rank,
       value_text, count(*) AS occurrences
FROM customers_text UNPIVOT (value_text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, created_at))))
GROUP BY column_name, value_text
QUALIFY value_rank <= 5
