SELECT u.id AS user_id, customer_id, coalesce(customers, 0) AS matched_customers,
       coalesce(orders, 0) AS orders_count, coalesce(amount, 0)::DECIMAL(20, 2) AS revenue
FROM app_users u LEFT JOIN (
    SELECT lower(trim(email, ' ')) AS address, min(customer_id) AS customer_id,
           count(DISTINCT customer_id) AS customers, count(order_id) AS orders, sum(total_amount) AS amount
    FROM ($customers) LEFT JOIN order_history USING (customer_id)
    WHERE contains(address, '@') AND NOT ends_with(address, '.invalid')
    GROUP BY address
) ON address = lower(trim(u.email, ' '))
