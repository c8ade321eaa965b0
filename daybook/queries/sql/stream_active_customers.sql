SELECT order_date, count(*) AS records, count(DISTINCT id) AS distinct_orders,
       count(DISTINCT customer_id) AS active_customers
FROM order_feed WHERE order_date IS NOT NULL GROUP BY order_date
