WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM order_history)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM baskets) / (a.buyers * b.buyers) AS lift
FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers HAVING count(*) >= 3
