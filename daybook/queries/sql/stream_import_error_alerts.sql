WITH gauge AS (
    SELECT *, min(sampled_at) FILTER (sample_value < 1)
              OVER (PARTITION BY series ORDER BY sampled_at DESC) AS cleared_at
    FROM ($samples) WHERE metric = 'import_errors'
)
SELECT series, min(sampled_at) AS started_at, cleared_at, count(*) AS samples, max(sample_value) AS peak
FROM gauge WHERE sample_value >= 1 GROUP BY series, cleared_at
