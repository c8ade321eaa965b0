SELECT * FROM ($top_sellers)
UNION ALL
SELECT dt, 0, NULL, NULL, orders_count, gmv FROM ($order_days)
