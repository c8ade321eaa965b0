SELECT metric, series, sampled_at, sample_value,
       (epoch_us(max(sampled_at) OVER ()) - epoch_us(sampled_at)) / 1e6 AS age_seconds,
       metric = 'import_errors' AND sample_value >= 1 AS alarm
FROM ($samples) QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY metric, series)
