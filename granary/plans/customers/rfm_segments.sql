WITH measured AS (
    SELECT customer_id, (DATE '2025-07-01' - @mixed_date(last_purchase_date))::INT AS recency,
           TRY_CAST(regexp_extract(total_purchases, '^([0-9]{1,9})(\.0+)?$', 1) AS INT) AS frequency,
           TRY_CAST(regexp_extract(total_amount_spent, '^[0-9]{1,8}(\.[0-9]+)?$') AS DECIMAL(18, 2)) AS monetary
    FROM @first_text_customers
), scored AS (
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM measured
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_score, r_score + f_score + m_score AS rfm_total,
       CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions' WHEN r_score = 1 THEN 'Lost'
            ELSE 'Regular' END AS segment
FROM scored
