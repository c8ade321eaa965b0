SELECT order_id, dt, seller_id, customer_id, product_id, quantity, total_amount, status,
       s.name AS seller_name, country, p.name AS product_name, category, base_price
FROM order_history JOIN ($sellers) s USING (seller_id) JOIN ($products) p USING (product_id)
