WITH earlier AS (
    SELECT 'fact_orders' AS table_name, dt::VARCHAR AS table_part, count(*) AS row_count, sum(total_amount) AS amount
    FROM order_history GROUP BY dt
    UNION ALL
    SELECT 'dim_seller', '', count(DISTINCT seller_id), NULL FROM ($seller_records)
    WHERE snapshot_date = (SELECT min(snapshot_date) FROM seller_feed)
    UNION ALL
    SELECT 'dim_customer', '', count(DISTINCT customer_id), NULL FROM ($customer_records)
    WHERE snapshot_date = (SELECT min(snapshot_date) FROM customer_feed)
    UNION ALL
    SELECT 'dim_product', '', count(*), coalesce(sum(base_price), 0) FROM (
        FROM ($product_records) WHERE snapshot_date = (SELECT min(snapshot_date) FROM product_feed)
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_no DESC) = 1
    )
), later AS (
    SELECT 'fact_orders', dt::VARCHAR, count(*), sum(total_amount) FROM ($final_fact) GROUP BY dt
    UNION ALL SELECT 'dim_seller', '', count(*), NULL FROM ($sellers)
    UNION ALL SELECT 'dim_customer', '', count(*), NULL FROM ($customers)
    UNION ALL SELECT 'dim_product', '', count(*), coalesce(sum(base_price), 0) FROM ($products)
)
SELECT * REPLACE (amount::DECIMAL(20, 2) AS amount) FROM (
    SELECT unnest(['before', 'stopped']) AS moment, * FROM earlier UNION ALL SELECT 'after', * FROM later
)
