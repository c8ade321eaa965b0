WITH listed AS (
    SELECT * FROM ($product_records)
    QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_date ORDER BY record_no DESC) = 1
), changes AS (
    SELECT * FROM listed
    QUALIFY (name, category, base_price) IS DISTINCT FROM
            lag((name, category, base_price)) OVER (PARTITION BY product_id ORDER BY snapshot_date)
)
SELECT product_id, (row_number() OVER w)::INT AS version, name, category, base_price,
       snapshot_date AS valid_from, lead(snapshot_date) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date)
