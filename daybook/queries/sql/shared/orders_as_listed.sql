SELECT o.*, p.product_id IS NOT NULL AS listed_then, p.category AS category_then, p.base_price AS price_then
FROM order_history o
LEFT JOIN ($product_records) p ON p.product_id = o.product_id AND p.snapshot_date <= o.dt
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY p.snapshot_date DESC, p.record_no DESC) = 1
