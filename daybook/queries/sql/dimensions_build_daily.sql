SELECT 'seller' AS dimension, seller_id AS member_id, name, country, joined_date FROM ($sellers)
UNION ALL BY NAME
SELECT 'customer' AS dimension, customer_id AS member_id, email, city, signup_date FROM ($customers)
UNION ALL BY NAME
SELECT 'product' AS dimension, product_id AS member_id, name, category, base_price FROM ($products)
UNION ALL BY NAME
SELECT DISTINCT 'date' AS dimension, run_date::VARCHAR AS member_id, year(run_date)::INT AS year,
       month(run_date)::INT AS month, (isodow(run_date) - 1)::INT AS day_of_week
FROM order_deliveries
