SELECT dt, count(*) AS orders_count, sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount)::DECIMAL(20, 2) AS gmv, sum(total_amount)::DOUBLE / count(*) AS avg_order_value
FROM order_history GROUP BY dt
