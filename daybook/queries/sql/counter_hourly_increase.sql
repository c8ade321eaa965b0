SELECT series, date_trunc('hour', sampled_at) AS hour_start,
       coalesce(sum(gain) FILTER (metric = 'task_successes_total'), 0) AS successes,
       coalesce(sum(gain) FILTER (metric = 'task_failures_total'), 0) AS failures,
       count(*) FILTER (sample_value < previous) AS resets,
       failures / nullif(successes + failures, 0) AS failure_rate
FROM (SELECT *, if(sample_value < previous, sample_value, sample_value - previous) AS gain FROM ($samples))
WHERE metric IN ('task_successes_total', 'task_failures_total')
GROUP BY series, hour_start
