$buyer_days
