WITH samples AS ($samples)
SELECT * FROM (
    SELECT metric AS panel, series, sampled_at, sample_value AS reading,
           metric = 'import_errors' AND sample_value >= 1 AS alarm
    FROM samples
    QUALIFY metric IN ('scheduler_heartbeat_total', 'task_successes_total', 'task_failures_total')
         OR metric IN ('runs_running', 'workflows_loaded', 'import_errors')
            AND sampled_at = max(sampled_at) OVER (PARTITION BY metric, series)
    UNION ALL
    SELECT 'mean_task_duration', series, sampled_at, mean_duration, false FROM ($task_durations)
) WHERE sampled_at >= (SELECT max(sampled_at) - INTERVAL 1 HOUR FROM samples)
