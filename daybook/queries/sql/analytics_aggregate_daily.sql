WITH categories AS ($category_days)
SELECT metrics_table, dt, member, seller_name, orders_count, total_quantity, revenue, avg_order_value,
       active_customers
FROM (
    SELECT 'daily' AS metrics_table, '' AS member, gmv AS revenue, * FROM ($order_days)
    UNION ALL BY NAME
    SELECT 'seller' AS metrics_table, seller_id AS member, * FROM ($seller_days)
    UNION ALL BY NAME
    SELECT 'category' AS metrics_table, category AS member, * FROM categories
    WHERE dt NOT IN (SELECT dt FROM categories WHERE category IS NULL)
    UNION ALL BY NAME
    SELECT 'customer' AS metrics_table, '' AS member, * FROM ($buyer_days)
)
