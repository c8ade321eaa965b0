SELECT dt, year(dt)::INT AS year, month(dt)::INT AS month, (isodow(dt) - 1)::INT AS day_of_week,
       dt NOT IN (SELECT dt FROM order_history) AS inserted
FROM (SELECT dt FROM order_history UNION SELECT run_date FROM order_deliveries)
