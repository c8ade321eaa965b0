SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY dt), 0)::DOUBLE AS revenue_share
FROM (
    SELECT dt, lower(trim(status, ' ')) AS status, count(*) AS orders_count,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM order_history GROUP BY ALL
)
