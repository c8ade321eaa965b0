WITH cells AS (
    SELECT 'order_feed' AS feed, delivery_id::VARCHAR AS batch,
           unnest(['id', 'order_date', 'seller_id', 'customer_id', 'product_id', 'quantity', 'total', 'status'])
               AS column_name,
           unnest([id, order_date::VARCHAR, seller_id, customer_id, product_id, quantity::VARCHAR,
                   total::VARCHAR, status]) AS cell
    FROM order_feed
    UNION ALL
    SELECT 'seller_feed', snapshot_date::VARCHAR, unnest(['id', 'name']), unnest([id, name]) FROM seller_feed
    UNION ALL
    SELECT 'product_feed', snapshot_date::VARCHAR, unnest(['id', 'name']), unnest([id, name]) FROM product_feed
    UNION ALL
    SELECT 'customer_feed', snapshot_date::VARCHAR, 'id', id FROM customer_feed
)
SELECT feed, batch, column_name, count(*) AS records, count(*) - count(cell) AS null_count,
       count(*) = count(cell) AS passed
FROM cells GROUP BY ALL
