SELECT id, user_id, event_type, created_at, payload ->> 'page' AS page, payload ->> 'device' AS device,
       CASE WHEN regexp_full_match(payload ->> 'duration_ms', '[0-9]{1,18}')
            THEN (payload ->> 'duration_ms')::BIGINT END AS duration_ms
FROM (SELECT *, CASE WHEN json_valid(event_data) THEN event_data END AS payload FROM app_events)
