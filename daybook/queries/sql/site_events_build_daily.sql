WITH logged AS (
    SELECT *, min(id) OVER alike AS first_id, count(*) OVER alike AS copies FROM ($flat_events)
    WINDOW alike AS (PARTITION BY user_id, event_type, page, device, duration_ms, created_at,
                                  CASE WHEN user_id IS NULL OR created_at IS NULL THEN id END)
)
SELECT coalesce(l.id, f.id) AS event_id, coalesce(l.user_id, f.user_id) AS user_id,
       coalesce(l.event_type, f.event_type) AS event_type, coalesce(l.page, f.page) AS page,
       coalesce(l.device, f.device) AS device, coalesce(l.duration_ms, f.duration_ms) AS duration_ms,
       coalesce(l.created_at, f.created_at) AS created_at,
       CASE WHEN f.id IS NULL THEN 'database' WHEN l.id IS NULL THEN 'file' ELSE 'both' END AS origin,
       coalesce(copies, 1) AS copies
FROM logged l FULL JOIN ($file_events) f ON f.id = l.id
WHERE l.id IS NOT DISTINCT FROM first_id
