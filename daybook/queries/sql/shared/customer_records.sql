SELECT id AS customer_id, email, city, registered_date AS signup_date, snapshot_date, record_no
FROM customer_feed
WHERE length(id) <= 30 AND coalesce(length(email), 0) <= 200 AND coalesce(length(city), 0) <= 100
