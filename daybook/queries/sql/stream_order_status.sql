SELECT id AS order_id, min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id,
       arg_min(status, delivery_id) AS first_status, arg_max(status, delivery_id) AS last_status,
       first_status <> last_status AS changed
FROM (
    SELECT id, delivery_id, max(status) AS status FROM order_feed
    WHERE id IS NOT NULL AND status IS NOT NULL GROUP BY ALL
) GROUP BY id
