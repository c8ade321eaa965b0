SELECT CASE WHEN year IS NULL THEN 'total' WHEN month IS NULL THEN 'year'
            WHEN day_of_week IS NULL THEN 'month' ELSE 'weekday' END AS grain,
       year, month, day_of_week, count(*) AS orders_count, sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount)::DECIMAL(20, 2) AS gmv, count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT *, year(dt)::INT AS year, month(dt)::INT AS month, (isodow(dt) - 1)::INT AS day_of_week
    FROM order_history
)
GROUP BY ROLLUP (year, month, day_of_week) HAVING count(*) > 0
