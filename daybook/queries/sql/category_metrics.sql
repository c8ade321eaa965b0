$category_days
