SELECT dataset, name, captured_at, lag(captured_at) OVER series AS previous_at,
       lag(original_amount) OVER series AS old_original, original_amount AS new_original,
       lag(sale_amount) OVER series AS old_sale, sale_amount AS new_sale,
       (old_original - old_sale) / old_original AS old_discount, (new_original - new_sale) / new_original AS new_discount
FROM sightings WHERE sale_amount <= original_amount
WINDOW series AS (PARTITION BY dataset, name ORDER BY captured_at)
QUALIFY 10 * new_original >= 11 * old_original AND new_sale >= old_sale
    AND (new_original - new_sale)::HUGEINT * old_original > (old_original - old_sale)::HUGEINT * new_original
