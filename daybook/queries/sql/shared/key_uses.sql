WITH delivered AS ($delivered),
uses AS (
    SELECT delivery_id, order_id, run_date, count(*) AS occurrences
    FROM delivered WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT u.*, coalesce(h.dt, (
    SELECT arg_min(e.run_date, e.delivery_id) FROM delivered e
    WHERE e.order_id = u.order_id AND e.delivery_id < u.delivery_id AND e.dt = e.run_date
)) AS owner_date
FROM uses u LEFT JOIN order_history h ON h.order_id = u.order_id
