SELECT delivery_id, run_date, id AS order_id, seller_id, customer_id, product_id, order_date AS dt,
       quantity, total, round(total, 2) AS total_amount, status
FROM order_feed JOIN order_deliveries USING (delivery_id)
