WITH versions AS (
    SELECT delivery_id, run_date, order_id, total_amount,
           (dt, seller_id, customer_id, product_id, quantity, total_amount::DECIMAL(16, 2), status) AS stated
    FROM ($delivered) WHERE order_id IS NOT NULL
    UNION
    SELECT NULL, dt, order_id, total_amount,
           (dt, seller_id, customer_id, product_id, quantity, total_amount::DECIMAL(16, 2), status)
    FROM order_history
), sets AS (
    SELECT delivery_id, run_date, order_id, list(stated ORDER BY stated) AS stated, sum(total_amount) AS amount
    FROM versions GROUP BY ALL
), replays AS (
    SELECT delivery_id, run_date, lag(delivery_id) OVER (PARTITION BY run_date ORDER BY delivery_id) AS previous
    FROM order_deliveries QUALIFY previous IS NOT NULL OR run_date IN (SELECT dt FROM order_history)
), old AS (
    SELECT r.delivery_id, r.run_date, order_id, stated, amount
    FROM replays r JOIN sets s ON s.run_date = r.run_date AND s.delivery_id IS NOT DISTINCT FROM r.previous
), new AS (
    SELECT * FROM sets SEMI JOIN replays USING (delivery_id)
)
SELECT delivery_id, order_id, run_date,
       CASE WHEN old.stated IS NULL THEN 'added' WHEN new.stated IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       (coalesce(new.amount, 0) - coalesce(old.amount, 0))::DECIMAL(26, 2) AS amount_delta
FROM new FULL JOIN old USING (delivery_id, order_id, run_date)
WHERE new.stated IS DISTINCT FROM old.stated
