$seller_days
