SELECT feedback_id, customer_key, email AS customer_email, order_id,
       CASE WHEN year(feedback_date) BETWEEN 2020 AND 2030
            THEN strftime(feedback_date, '%Y%m%d')::INT END AS date_key,
       rating, category[:50] AS feedback_category, length(comment_text)::INT AS comment_length
FROM feedback_docs f
LEFT JOIN @dim_customers_load c
  ON c.customer_id = f.customer_id AND feedback_date::DATE BETWEEN effective_date AND expiration_date
