SELECT date_trunc('month', dt)::DATE AS month_start, listed_then, category_then, category AS category_now,
       count(*) AS orders_count, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM ($orders_as_listed) JOIN ($products) USING (product_id)
GROUP BY ALL
