SELECT dataset, captured_at, row_index, if(is_late, 'late', 'on_time') AS lane, rank, name, original_price, sale_price
FROM listings
