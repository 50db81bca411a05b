SELECT DISTINCT name, is_food AS has_keyword FROM listings
