SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY revenue DESC, seller_id)::INT AS place,
       seller_id, seller_name, orders_count, revenue
FROM ($seller_days) QUALIFY place <= 5
