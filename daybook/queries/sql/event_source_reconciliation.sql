WITH filed AS ($file_events)
SELECT * FROM (
    SELECT coalesce(f.id, a.id) AS id, CASE
        WHEN a.id IS NULL THEN 'file_only'
        WHEN f.id IS NULL THEN if(a.created_at::DATE IN (SELECT created_at::DATE FROM filed), 'database_only', NULL)
        WHEN f.user_id IS DISTINCT FROM a.user_id OR f.event_type <> a.event_type
             OR f.created_at IS DISTINCT FROM date_trunc('second', a.created_at) THEN 'different'
        END AS finding,
        coalesce(f.created_at, a.created_at)::DATE AS event_date
    FROM filed f FULL JOIN app_events a ON a.id = f.id
) WHERE finding IS NOT NULL
