WITH fact AS ($final_fact),
views AS (
    SELECT created_at::DATE AS dt, page[4:] AS product_id, user_id FROM ($flat_events)
    WHERE event_type = 'page_view' AND created_at IS NOT NULL AND page LIKE '/p/_%'
), seen AS (
    SELECT date_trunc('month', dt)::DATE AS month, product_id, count(*) AS views, count(DISTINCT user_id) AS viewers
    FROM views WHERE dt IN (SELECT dt FROM fact) GROUP BY ALL
), sold AS (
    SELECT date_trunc('month', dt)::DATE AS month, product_id, count(*) AS orders, sum(total_amount) AS revenue
    FROM fact WHERE dt IN (SELECT dt FROM views) GROUP BY ALL
)
SELECT month, product_id, category, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers,
       coalesce(orders, 0) AS orders_count, coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue,
       coalesce(orders, 0) / seen.views AS orders_per_view
FROM seen FULL JOIN sold USING (month, product_id) LEFT JOIN ($products) USING (product_id)
