WITH cells AS (
    SELECT *, if(column_name IN ('status', 'order_date', 'delivery_date'), 'text', 'number') AS kind,
           CASE WHEN kind = 'number' THEN cell::DOUBLE END AS number
    FROM (SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM orders_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, kind, count(cell) AS non_null, count(*) - count(cell) AS missing,
       1 - count(cell) / count(*) AS missing_share, count(DISTINCT cell) AS distinct_values,
       avg(number) AS mean_value, stddev_samp(number) AS std_value, min(number) AS min_value,
       max(number) AS max_value, median(number) AS median_value
FROM cells
GROUP BY ALL
