WITH on_date AS (SELECT * FROM ($delivered) WHERE dt = run_date),
promoted AS ($promoted),
fact AS (
    SELECT dt, total_amount FROM order_history WHERE dt NOT IN (SELECT promoted_date FROM promoted)
    UNION ALL
    SELECT dt, total_amount FROM on_date SEMI JOIN promoted USING (delivery_id)
), newest AS (
    SELECT * FROM ($verdicts) QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY run_date)
)
SELECT n.run_date, n.delivery_id, verdict,
       (SELECT count(*) FROM on_date o WHERE o.delivery_id = n.delivery_id) AS held_orders,
       (SELECT coalesce(sum(total_amount), 0) FROM on_date o WHERE o.delivery_id = n.delivery_id)
           ::DECIMAL(20, 2) AS held_amount,
       p.delivery_id AS shown_delivery_id,
       (SELECT count(*) FROM fact WHERE dt = n.run_date) AS shown_orders,
       (SELECT coalesce(sum(total_amount), 0) FROM fact WHERE dt = n.run_date)::DECIMAL(20, 2) AS shown_amount
FROM newest n LEFT JOIN promoted p ON p.promoted_date = n.run_date
WHERE verdict <> 'pass'
