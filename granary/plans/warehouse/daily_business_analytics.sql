WITH ratings AS (
    SELECT feedback_date::DATE AS analytics_date,
           (sign(sum(rating)) * ((abs(sum(rating)) * 200)::BIGINT + count(rating))
            // nullif(2 * count(rating), 0) * 0.01)::DECIMAL(3, 2) AS avg_customer_rating
    FROM feedback_docs
    WHERE feedback_date IS NOT NULL
    GROUP BY ALL
)
SELECT analytics_date, coalesce(COLUMNS(* EXCLUDE (analytics_date)), '0')
FROM (FROM @daily_order_figures FULL JOIN ratings USING (analytics_date))
