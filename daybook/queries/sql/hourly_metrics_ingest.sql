WITH used AS (
    SELECT * FROM ($newest_readings)
    WHERE hour_of_day BETWEEN 0 AND 23 AND metric_type IN ('page_views', 'api_calls', 'errors', 'latency_ms')
)
SELECT metric_date, hour_of_day,
       max(metric_value) FILTER (metric_type = 'page_views') AS page_views,
       max(metric_value) FILTER (metric_type = 'api_calls') AS api_calls,
       max(metric_value) FILTER (metric_type = 'errors') AS errors,
       max(metric_value) FILTER (metric_type = 'latency_ms') AS latency_ms,
       errors / nullif(api_calls, 0) AS error_rate, count(metric_value) = 4 AS complete
FROM (SELECT DISTINCT metric_date, unnest(range(24))::INT AS hour_of_day FROM used)
LEFT JOIN used USING (metric_date, hour_of_day)
GROUP BY metric_date, hour_of_day
