SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, ((SELECT max(dt) FROM order_history) - max(dt))::INT AS recency_days,
           count(*) AS orders_count, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM order_history GROUP BY customer_id
)
