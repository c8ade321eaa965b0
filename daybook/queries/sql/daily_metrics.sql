$order_days
