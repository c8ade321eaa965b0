WITH marked AS (
    SELECT *, coalesce(
        created_at >= lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, id) + INTERVAL 30 MINUTE,
        true
    ) AS opens
    FROM app_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       first(event_type ORDER BY created_at, id) AS first_type,
       last(event_type ORDER BY created_at, id) AS last_type
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY created_at, id) AS visit FROM marked)
GROUP BY user_id, visit
