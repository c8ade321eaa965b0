WITH stored AS (
    SELECT product_id, arg_max((name, category, base_price), (snapshot_date, record_no)) AS before
    FROM ($product_records) WHERE snapshot_date < (SELECT max(snapshot_date) FROM product_feed) GROUP BY ALL
)
SELECT product_id, name, category, base_price, CASE
    WHEN snapshot_date < (SELECT max(snapshot_date) FROM product_feed) THEN 'kept'
    WHEN stored.product_id IS NULL THEN 'inserted'
    WHEN before IS DISTINCT FROM (name, category, base_price) THEN 'updated'
    ELSE 'unchanged' END AS action
FROM ($products) LEFT JOIN stored USING (product_id)
