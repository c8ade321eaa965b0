WITH stored AS (
    SELECT seller_id, arg_max((name, country, joined_date), (snapshot_date, record_no)) AS before
    FROM ($seller_records) WHERE snapshot_date < (SELECT max(snapshot_date) FROM seller_feed) GROUP BY ALL
)
SELECT seller_id, name, country, joined_date, CASE
    WHEN snapshot_date < (SELECT max(snapshot_date) FROM seller_feed) THEN 'kept'
    WHEN stored.seller_id IS NULL THEN 'inserted'
    WHEN before IS DISTINCT FROM (name, country, joined_date) THEN 'updated'
    ELSE 'unchanged' END AS action
FROM ($sellers) LEFT JOIN stored USING (seller_id)
