SELECT dataset, captured_at, row_index, name, rank_no, original_amount, sale_amount,
       (original_amount - sale_amount) / original_amount AS discount_rate,
       CASE WHEN coalesce(name, '') = '' THEN 'no_name'
            WHEN rank_no IS NULL THEN 'bad_rank'
            WHEN coalesce(sale_price, '') IN ('', 'N/A') THEN 'no_sale_price'
            WHEN sale_amount IS NULL THEN 'bad_sale_price'
            WHEN original_amount IS NULL AND original_price NOT IN ('', 'N/A') THEN 'bad_original_price'
            WHEN sale_amount > original_amount THEN 'sale_above_original' END AS problem
FROM listings
