SELECT window_start, event_type, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count
FROM (
    SELECT event_type,
           time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT id, event_type, created_at FROM ($valid_lines))
) GROUP BY ALL
