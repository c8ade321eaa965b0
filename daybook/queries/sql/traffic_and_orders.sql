WITH traffic AS (
    SELECT metric_date AS dt, (sum(metric_value) FILTER (metric_type = 'page_views'))::BIGINT AS page_views,
           (sum(metric_value) FILTER (metric_type = 'errors'))::BIGINT AS errors,
           count(*) FILTER (metric_type = 'page_views') AS hours
    FROM ($newest_readings) WHERE metric_value IS NOT NULL GROUP BY ALL
)
SELECT dt, page_views, errors, coalesce(hours, 0)::INT AS hours_covered,
       coalesce(orders_count, 0) AS orders_count, coalesce(gmv, 0) AS gmv,
       CASE WHEN hours = 24 AND page_views > 0 THEN coalesce(orders_count, 0) / page_views END AS orders_per_view
FROM traffic FULL JOIN ($order_days) USING (dt)
