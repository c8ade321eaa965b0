SELECT layer, table_name, column_count,
       if(table_name = 'fact_orders', (SELECT count(*) FROM order_history), 0) AS row_count
FROM (VALUES
    ('staging', 'orders', 9),
    ('dwh', 'fact_orders', 9),
    ('dwh', 'dim_seller', 4),
    ('dwh', 'dim_customer', 4),
    ('dwh', 'dim_product', 4),
    ('dwh', 'dim_date', 4),
    ('analytics', 'daily_metrics', 5),
    ('analytics', 'seller_metrics', 7),
    ('analytics', 'category_metrics', 6),
    ('analytics', 'customer_metrics', 2)
) created (layer, table_name, column_count)
