SELECT effective_date AS batch_date,
       count(*) FILTER (change = 'inserted') AS inserted,
       count(*) FILTER (change = 'updated') AS updated,
       count(*) FILTER (change = 'unchanged') AS unchanged
FROM @customer_day_changes
GROUP BY ALL
