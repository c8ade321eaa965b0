WITH stored AS (
    SELECT customer_id, arg_max((email, city, signup_date), (snapshot_date, record_no)) AS before
    FROM ($customer_records) WHERE snapshot_date < (SELECT max(snapshot_date) FROM customer_feed) GROUP BY ALL
)
SELECT customer_id, email, city, signup_date, CASE
    WHEN snapshot_date < (SELECT max(snapshot_date) FROM customer_feed) THEN 'kept'
    WHEN stored.customer_id IS NULL THEN 'inserted'
    WHEN before IS DISTINCT FROM (email, city, signup_date) THEN 'updated'
    ELSE 'unchanged' END AS action
FROM ($customers) LEFT JOIN stored USING (customer_id)
