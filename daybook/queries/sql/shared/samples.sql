SELECT *, lag(sample_value) OVER (PARTITION BY metric, series ORDER BY sampled_at) AS previous
FROM (SELECT DISTINCT * FROM monitor_samples WHERE isfinite(sample_value))
