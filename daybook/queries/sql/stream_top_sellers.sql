$top_sellers
