WITH RECURSIVE holders AS (
    SELECT id, min(id) OVER (PARTITION BY address) AS first_id
    FROM (SELECT id, lower(trim(email, ' ')) AS address FROM customer_feed)
    WHERE id IS NOT NULL AND contains(address, '@') AND NOT ends_with(address, '.invalid')
), links (here, there) AS (
    SELECT id, first_id FROM holders UNION SELECT first_id, id FROM holders
), reached (origin, customer_id) AS (
    SELECT id, id FROM customer_feed WHERE id IS NOT NULL AND id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = customer_id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)
