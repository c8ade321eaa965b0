WITH promoted AS ($promoted)
SELECT order_id, seller_id, customer_id, product_id, dt, quantity, total_amount, status
FROM order_history WHERE dt NOT IN (SELECT promoted_date FROM promoted)
UNION ALL
SELECT order_id, seller_id, customer_id, product_id, dt, quantity, try_cast(total_amount AS DECIMAL(10, 2)),
       status
FROM ($delivered) SEMI JOIN promoted USING (delivery_id) WHERE dt = run_date
