SELECT dag_id, task_id, execution_date::DATE AS execution_day, count(*) AS total_runs,
       count(*) FILTER (status = 'success') AS successful_runs, count(*) FILTER (status = 'failed') AS failed_runs,
       avg(duration_seconds) AS avg_duration_seconds,
       coalesce(sum(records_processed), 0)::BIGINT AS total_records_processed
FROM task_runs
GROUP BY ALL
