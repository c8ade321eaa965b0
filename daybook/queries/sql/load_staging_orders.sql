WITH loads AS (SELECT * FROM ($verdicts) WHERE verdict <> 'rejected'),
written AS (SELECT * FROM ($delivered) SEMI JOIN loads USING (delivery_id))
SELECT order_id, seller_id, customer_id, product_id, dt, quantity,
       try_cast(total_amount AS DECIMAL(10, 2)) AS total_amount, status, delivery_id
FROM written w
WHERE NOT EXISTS (FROM written later WHERE later.delivery_id > w.delivery_id AND later.order_id = w.order_id)
  AND NOT EXISTS (FROM loads later WHERE later.delivery_id > w.delivery_id AND later.run_date = w.dt)
