WITH RECURSIVE edges AS (
    SELECT source, target, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (
        SELECT lag(product_id) OVER (PARTITION BY customer_id ORDER BY dt, order_id) AS source,
               product_id AS target
        FROM order_history
    ) WHERE source <> target GROUP BY source, target
), nodes AS (
    SELECT product_id, count(*) OVER () AS n, product_id NOT IN (SELECT source FROM edges) AS dead_end
    FROM (SELECT DISTINCT product_id FROM order_history)
), scores AS (
    SELECT 0 AS step, product_id, n, dead_end, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, product_id, n, dead_end,
           0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS inflow FROM scores JOIN edges ON source = product_id GROUP BY target
    ) ON target = product_id
    WHERE step < 20
)
SELECT product_id, coalesce((SELECT sum(weight) FROM edges WHERE target = product_id), 0)::BIGINT AS in_weight,
       score
FROM scores WHERE step = 20
