SELECT dt, count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT dt FROM order_history
    UNION SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-04-30', INTERVAL 1 DAY))::DATE
) LEFT JOIN order_history USING (dt)
GROUP BY dt
