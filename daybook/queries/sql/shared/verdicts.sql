WITH rejected AS (
    SELECT delivery_id FROM ($delivered)
    WHERE (length(order_id) <= 30 AND length(seller_id) <= 30 AND length(customer_id) <= 30
           AND length(product_id) <= 30 AND length(status) <= 20 AND abs(total_amount) <= 99999999.99
           AND dt IS NOT NULL AND quantity IS NOT NULL) IS NOT TRUE
    UNION
    SELECT delivery_id FROM ($key_uses) WHERE occurrences > 1 OR owner_date <> run_date
), staged_offences AS (
    SELECT * FROM ($offences) WHERE delivery_id NOT IN (FROM rejected)
)
SELECT delivery_id, run_date, CASE
    WHEN delivery_id IN (FROM rejected) THEN 'rejected'
    WHEN delivery_id IN (SELECT delivery_id FROM staged_offences) THEN 'fail'
    WHEN delivery_id > (SELECT min(delivery_id) FROM staged_offences WHERE rule_name = 'no_future_dates')
        THEN 'fail'
    ELSE 'pass' END AS verdict
FROM order_deliveries
