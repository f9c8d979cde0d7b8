SELECT category, floor(rating + 0.5)::INT AS stars, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS review_share
FROM feedback_docs
WHERE rating BETWEEN 1 AND 5
GROUP BY category, stars
