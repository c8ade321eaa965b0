SELECT date_trunc('month', dt)::DATE AS month_start, country, city, count(*) AS orders_count,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, count(DISTINCT customer_id) AS buyers
FROM order_history LEFT JOIN ($sellers) USING (seller_id) LEFT JOIN ($customers) USING (customer_id)
GROUP BY ALL
