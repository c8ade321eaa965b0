SELECT id AS seller_id, name, country, joined_date, snapshot_date, record_no
FROM seller_feed
WHERE length(id) <= 30 AND length(name) <= 100 AND coalesce(length(country), 0) <= 100
