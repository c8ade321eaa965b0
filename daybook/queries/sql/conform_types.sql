SELECT delivery_id, id AS order_id, seller_id, customer_id, product_id, order_date AS dt, quantity,
       try_cast(round(total, 2) AS DECIMAL(10, 2)) AS total_amount, status,
       CASE WHEN id IS NULL OR seller_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                 OR order_date IS NULL OR quantity IS NULL OR total IS NULL OR status IS NULL THEN 'missing'
            WHEN greatest(length(id), length(seller_id), length(customer_id), length(product_id)) > 30
                 OR length(status) > 20 THEN 'too_long'
            WHEN abs(round(total, 2)) > 99999999.99 THEN 'overflow'
       END AS problem
FROM order_feed
