SELECT * FROM (
    SELECT *, unnest([
        CASE WHEN dt = run_date AND order_id IS NULL THEN 'not_null_order_id' END,
        CASE WHEN dt = run_date AND (status IS NULL OR trim(status, ' ') = '') THEN 'not_empty_status' END,
        CASE WHEN dt > DATE '2025-06-30' THEN 'no_future_dates' END,
        CASE WHEN dt = run_date AND quantity <= 0 THEN 'quantity_positive' END,
        CASE WHEN dt = run_date AND total_amount <= 0 THEN 'total_amount_positive' END
    ]) AS rule_name
    FROM ($delivered)
) WHERE rule_name IS NOT NULL
