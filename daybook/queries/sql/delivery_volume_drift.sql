WITH sizes AS (
    SELECT d.delivery_id, run_date, count(f.delivery_id) AS records
    FROM order_deliveries d LEFT JOIN order_feed f ON f.delivery_id = d.delivery_id AND order_date = run_date
    GROUP BY ALL
), days AS (
    SELECT run_date AS dt, arg_max(records, delivery_id) AS size FROM sizes GROUP BY ALL
    UNION ALL
    SELECT dt, count(*) FROM order_history WHERE dt NOT IN (SELECT run_date FROM sizes) GROUP BY ALL
)
SELECT delivery_id, run_date, records, median(size) AS usual_records,
       records / nullif(usual_records, 0) - 1 AS drift, coalesce(abs(drift) > 0.5, false) AS suspicious
FROM sizes LEFT JOIN days ON run_date - dt IN (7, 14, 21, 28)
GROUP BY delivery_id, run_date, records
