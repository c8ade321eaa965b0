WITH promoted AS ($promoted),
days AS (
    SELECT promoted_date, d.delivery_id, count(order_id) AS orders, sum(total_amount) AS gmv,
           count(DISTINCT customer_id) AS active_customers,
           count(DISTINCT s.seller_id) AS seller_rows,
           sum(total_amount) FILTER (s.seller_id IS NOT NULL) AS of_sellers,
           count(DISTINCT category) AS categories,
           sum(total_amount) FILTER (category IS NOT NULL) AS of_categories,
           count(p.product_id) > count(category) AS refused
    FROM promoted d
    LEFT JOIN ($delivered) o ON o.delivery_id = d.delivery_id AND o.dt = d.promoted_date
    LEFT JOIN ($sellers) s ON s.seller_id = o.seller_id
    LEFT JOIN ($products) p ON p.product_id = o.product_id
    GROUP BY ALL
)
SELECT promoted_date AS dt, delivery_id, (isodow(promoted_date) - 1)::INT AS day_of_week,
       nullif(orders, 0) AS orders_count, gmv::DECIMAL(20, 2) AS gmv, active_customers, seller_rows,
       coalesce(of_sellers, 0)::DECIMAL(20, 2) AS seller_revenue, if(refused, 0, categories) AS category_rows,
       if(refused, 0, coalesce(of_categories, 0))::DECIMAL(20, 2) AS category_revenue
FROM days
