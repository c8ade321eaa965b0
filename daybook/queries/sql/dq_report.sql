WITH checks AS (
    SELECT delivery_id, run_date, unnest([
        'not_null_order_id', 'not_empty_status', 'no_future_dates', 'quantity_positive', 'total_amount_positive'
    ]) AS rule_name
    FROM order_deliveries
)
SELECT delivery_id, rule_name, c.run_date, if(count(o.run_date) > 0, 'FAIL', 'OK') AS status,
       count(o.run_date) AS errors
FROM checks c LEFT JOIN ($offences) o USING (delivery_id, rule_name)
GROUP BY ALL
