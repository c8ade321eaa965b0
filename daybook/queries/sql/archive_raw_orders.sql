SELECT run_date AS dt, f.* EXCLUDE (delivery_id)
FROM order_feed f
JOIN (SELECT run_date, max(delivery_id) AS newest FROM order_deliveries GROUP BY ALL) ON delivery_id = newest
