WITH landed AS (
    SELECT 'sellers' AS feed, snapshot_date, id, id IS NULL OR name IS NULL AS missing,
           length(id) > 30 OR length(name) > 100 OR length(country) > 100 AS long
    FROM seller_feed
    UNION ALL
    SELECT 'products', snapshot_date, id, id IS NULL OR name IS NULL,
           length(id) > 30 OR length(name) > 100 OR length(category) > 50
    FROM product_feed
    UNION ALL
    SELECT 'customers', snapshot_date, id, id IS NULL,
           length(id) > 30 OR length(email) > 200 OR length(city) > 100
    FROM customer_feed
), snapshots AS (
    SELECT feed, snapshot_date, count(*) AS records, count(DISTINCT id) AS distinct_ids,
           count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
           count(*) FILTER (missing) AS missing_required, count(*) FILTER (long) AS too_long,
           lag(snapshot_date) OVER (PARTITION BY feed ORDER BY snapshot_date) AS previous
    FROM (SELECT *, count(*) OVER (PARTITION BY feed, snapshot_date, id) AS copies FROM landed)
    GROUP BY feed, snapshot_date
)
SELECT * EXCLUDE (previous), (
    SELECT count(id) FROM (
        SELECT id FROM landed WHERE feed = s.feed AND snapshot_date = s.previous
        EXCEPT SELECT id FROM landed WHERE feed = s.feed AND snapshot_date = s.snapshot_date
    )
) AS vanished_ids
FROM snapshots s
