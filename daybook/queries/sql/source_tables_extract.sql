SELECT e.id AS event_id, user_id, event_type, e.created_at, page, device, duration_ms,
       username, city AS user_city, active AS user_active
FROM ($flat_events) e LEFT JOIN app_users u ON u.id = e.user_id
