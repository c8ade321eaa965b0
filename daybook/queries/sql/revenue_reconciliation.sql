SELECT dt, sum(total_amount)::DECIMAL(20, 2) AS gmv,
       sum(if(s.seller_id IS NOT NULL, total_amount, 0))::DECIMAL(20, 2) AS seller_revenue,
       sum(if(s.seller_id IS NULL, total_amount, 0))::DECIMAL(20, 2) AS orphan_seller_revenue,
       sum(if(category IS NOT NULL, total_amount, 0))::DECIMAL(20, 2) AS category_revenue,
       sum(if(p.product_id IS NOT NULL AND category IS NULL, total_amount, 0))::DECIMAL(20, 2)
           AS uncategorised_revenue,
       sum(if(p.product_id IS NULL, total_amount, 0))::DECIMAL(20, 2) AS orphan_product_revenue
FROM order_history o
LEFT JOIN ($sellers) s ON s.seller_id = o.seller_id
LEFT JOIN ($products) p ON p.product_id = o.product_id
GROUP BY dt
