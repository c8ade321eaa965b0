SELECT dimension, missing_id, count(*) AS orders_count, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM (
    SELECT 'seller' AS dimension, seller_id AS missing_id, *
    FROM order_history ANTI JOIN ($sellers) USING (seller_id)
    UNION ALL SELECT 'customer', customer_id, * FROM order_history ANTI JOIN ($customers) USING (customer_id)
    UNION ALL SELECT 'product', product_id, * FROM order_history ANTI JOIN ($products) USING (product_id)
) GROUP BY ALL
