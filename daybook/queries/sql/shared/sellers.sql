SELECT * FROM ($seller_records)
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY snapshot_date DESC, record_no DESC) = 1
