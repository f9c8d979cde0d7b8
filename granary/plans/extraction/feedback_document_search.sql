SELECT feedback_id, (row_number() OVER (ORDER BY feedback_date DESC NULLS LAST, feedback_id))::INT AS result_rank,
       customer_id, order_id, rating, feedback_date
FROM feedback_docs
WHERE status IN ('new', 'in_progress') AND order_id IS NOT NULL
  AND regexp_matches(lower(comment_text), 'parcel|box|lid|коробка|крышка')
  AND (list_has_all(tags, ['photo', 'courier']) OR (list_contains(tags, 'refund') AND rating <= 2))
QUALIFY result_rank <= 100
