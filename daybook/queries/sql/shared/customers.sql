SELECT * FROM ($customer_records)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC, record_no DESC) = 1
