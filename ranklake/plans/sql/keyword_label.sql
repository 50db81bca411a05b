SELECT dataset, captured_at, row_index, name, is_food::BIGINT AS label FROM listings
