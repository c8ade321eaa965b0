WITH steps AS (
    SELECT user_id, created_at::DATE AS event_date, event_type, created_at
    FROM app_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), viewed AS (
    SELECT user_id, event_date, min(created_at) AS viewed_at FROM steps
    WHERE event_type = 'page_view' GROUP BY ALL
), clicked AS (
    SELECT user_id, event_date, min(created_at) AS clicked_at FROM steps JOIN viewed USING (user_id, event_date)
    WHERE event_type = 'click' AND created_at > viewed_at GROUP BY ALL
), bought AS (
    SELECT user_id, event_date, min(created_at) AS bought_at FROM steps JOIN clicked USING (user_id, event_date)
    WHERE event_type = 'purchase' AND created_at > clicked_at GROUP BY ALL
)
SELECT event_date, count(*) AS viewers, count(clicked_at) AS clickers, count(bought_at) AS purchasers,
       count(bought_at) / count(*) AS conversion
FROM viewed LEFT JOIN clicked USING (user_id, event_date) LEFT JOIN bought USING (user_id, event_date)
GROUP BY event_date
