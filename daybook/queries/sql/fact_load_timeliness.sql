SELECT dt, count(order_id) AS orders_count,
       count(*) FILTER (loaded_at > dt + INTERVAL 30 HOUR) AS late_orders,
       count(order_id) - count(loaded_at) AS unstamped_orders,
       (epoch_us(max(loaded_at)) - epoch_us((dt + 1)::TIMESTAMP)) / 3600e6 AS hours_to_complete,
       CASE WHEN orders_count = 0 THEN 'missing' WHEN late_orders > 0 THEN 'late' ELSE 'on_time' END AS state
FROM ($calendar) LEFT JOIN order_history USING (dt)
GROUP BY dt
