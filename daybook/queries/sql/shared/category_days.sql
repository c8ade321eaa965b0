SELECT dt, category, count(*) AS orders_count, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM order_history JOIN ($products) USING (product_id)
GROUP BY ALL
