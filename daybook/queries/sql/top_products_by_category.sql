SELECT month_start, category,
       row_number() OVER (PARTITION BY month_start, category ORDER BY revenue DESC, product_id)::INT AS place,
       product_id, name AS product_name, units, revenue
FROM (
    SELECT date_trunc('month', dt)::DATE AS month_start, category, product_id, name,
           sum(quantity)::BIGINT AS units, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM order_history JOIN ($products) USING (product_id) WHERE category IS NOT NULL GROUP BY ALL
) QUALIFY place <= 10
