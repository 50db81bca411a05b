SELECT dataset, row_index, captured_at, rank, name, original_price, sale_price
FROM listings QUALIFY captured_at = max(captured_at) OVER (PARTITION BY dataset)
