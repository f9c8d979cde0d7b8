WITH monthly AS (
    SELECT product_id, date_diff('month', DATE '2025-07-01', @iso_date(order_date)) AS x, sum(quantity * price) AS y
    FROM orders_raw
    WHERE product_id IS NOT NULL AND quantity * price IS NOT NULL AND x < 0
    GROUP BY ALL
), series AS (
    SELECT product_id, x, coalesce(y, 0) AS y
    FROM (SELECT product_id, unnest(range(min(x), 0)) AS x FROM monthly GROUP BY product_id)
    LEFT JOIN monthly USING (product_id, x)
)
SELECT product_id, count(*)::INT AS months,
       round(CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(y, x) END, 6) AS monthly_trend,
       round(CASE WHEN count(*) = 1 THEN sum(y) ELSE regr_intercept(y, x) END, 6) AS forecast_revenue
FROM series
GROUP BY product_id
