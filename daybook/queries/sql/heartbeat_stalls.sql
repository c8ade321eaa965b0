WITH heart AS (
    SELECT *, max(sampled_at) OVER (PARTITION BY series) AS last_sample,
           sample_value IS DISTINCT FROM previous AS beat
    FROM ($samples) WHERE metric = 'scheduler_heartbeat_total'
), periods AS (
    SELECT series, sampled_at AS started_at,
           lead(sampled_at) OVER (PARTITION BY series ORDER BY sampled_at) AS next_beat,
           coalesce(next_beat, last_sample) AS ended_at
    FROM heart WHERE beat
)
SELECT series, started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
       (SELECT count(*) FROM heart h
        WHERE h.series = p.series AND h.sampled_at > started_at AND h.sampled_at <= ended_at AND NOT beat
       ) AS flat_samples,
       next_beat IS NOT NULL AS recovered
FROM periods p WHERE ended_at > started_at + INTERVAL 60 SECOND
