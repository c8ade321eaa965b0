SELECT * FROM ($product_records)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC, record_no DESC) = 1
