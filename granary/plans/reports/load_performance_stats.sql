SELECT target_table, execution_date::DATE AS load_date, count(*) AS load_count,
       avg(records_processed / duration_seconds) AS avg_records_per_sec,
       min(records_processed / duration_seconds) AS min_records_per_sec,
       max(records_processed / duration_seconds) AS max_records_per_sec
FROM task_runs
WHERE status = 'success' AND target_table IS NOT NULL AND records_processed IS NOT NULL AND duration_seconds > 0
GROUP BY ALL
