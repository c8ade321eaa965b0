SELECT id AS product_id, name, category, price AS base_price, stock, active, snapshot_date, record_no
FROM product_feed
WHERE length(id) <= 30 AND length(name) <= 100 AND coalesce(length(category), 0) <= 50
