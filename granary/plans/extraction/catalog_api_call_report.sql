SELECT request_id, max(page_no)::BIGINT AS last_page,
       arg_max(CASE WHEN outcome IN ('fetched', 'missing') THEN 'complete' ELSE coalesce(outcome, 'unfinished') END,
               page_no) AS status,
       count(*) FILTER (outcome = 'fetched') AS pages_fetched,
       count(*) FILTER (outcome = 'fetched' AND p.tries > 1) AS pages_recovered,
       coalesce(sum(p.tries), 0)::BIGINT AS tries, coalesce(sum(len(p.records)), 0)::BIGINT AS records
FROM @reached_catalog_pages p
GROUP BY request_id
