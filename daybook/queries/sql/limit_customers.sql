SELECT snapshot_date, row_number() OVER (PARTITION BY snapshot_date ORDER BY record_no)::INT AS place,
       id AS customer_id, email, city, registered_date AS signup_date
FROM customer_feed QUALIFY place <= 500
