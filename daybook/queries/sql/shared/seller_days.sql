SELECT dt, seller_id, name AS seller_name, count(*) AS orders_count,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM order_history JOIN ($sellers) USING (seller_id)
GROUP BY ALL
