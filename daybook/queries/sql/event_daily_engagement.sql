SELECT created_at::DATE AS event_date, event_type, lower(device) AS device, count(*) AS event_count,
       count(DISTINCT user_id) AS users, count(DISTINCT page) AS distinct_pages,
       avg(duration_ms) AS avg_duration_ms
FROM ($flat_events) WHERE created_at IS NOT NULL GROUP BY ALL
