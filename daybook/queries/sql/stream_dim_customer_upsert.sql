SELECT customer_id, email, city, signup_date, snapshot_date FROM ($customers)
