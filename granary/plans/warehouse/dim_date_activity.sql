WITH days AS (
    SELECT range::DATE AS d FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, dayofweek(d)::INT AS day_of_week,
       dayname(d) AS day_name, day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
       week(d)::INT AS week_of_year, month(d)::INT AS month, monthname(d) AS month_name,
       quarter(d)::INT AS quarter, year(d)::INT AS year, isodow(d) >= 6 AS is_weekend, false AS is_holiday,
       year(d)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter, count(order_id) AS order_count
FROM days LEFT JOIN @valid_orders ON order_day = d
GROUP BY d
