WITH points AS (
    SELECT series, sampled_at, s.sample_value AS seconds, c.sample_value AS tasks
    FROM ($samples) s JOIN ($samples) c USING (series, sampled_at)
    WHERE s.metric = 'task_duration_sum' AND c.metric = 'task_duration_count'
), steps AS (
    SELECT series, sampled_at, lag(sampled_at) OVER w AS since,
           seconds - if(seconds < lag(seconds) OVER w, 0, lag(seconds) OVER w) AS seconds,
           tasks - if(tasks < lag(tasks) OVER w, 0, lag(tasks) OVER w) AS tasks
    FROM points WINDOW w AS (PARTITION BY series ORDER BY sampled_at)
)
SELECT p.series, p.sampled_at, count(*)::INT AS points,
       coalesce(sum(s.seconds) FILTER (s.since > p.sampled_at - INTERVAL 5 MINUTE), 0) AS seconds_gained,
       coalesce(sum(s.tasks) FILTER (s.since > p.sampled_at - INTERVAL 5 MINUTE), 0) AS tasks_gained,
       seconds_gained / nullif(tasks_gained, 0) AS mean_duration
FROM points p JOIN steps s
  ON s.series = p.series AND s.sampled_at <= p.sampled_at AND s.sampled_at > p.sampled_at - INTERVAL 5 MINUTE
GROUP BY p.series, p.sampled_at
