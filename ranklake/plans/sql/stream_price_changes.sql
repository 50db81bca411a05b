WITH timely_sightings AS (
    FROM listings WHERE name <> '' AND NOT is_late
    QUALIFY row_number() OVER (PARTITION BY dataset, captured_at, name ORDER BY row_index) = 1
)
SELECT dataset, name, captured_at, lag(captured_at) OVER series AS previous_at, lag(sale_amount) OVER series AS old_amount,
       sale_amount AS new_amount, (new_amount - old_amount) / old_amount AS change_rate
FROM timely_sightings WHERE sale_amount IS NOT NULL
WINDOW series AS (PARTITION BY dataset, name ORDER BY captured_at)
QUALIFY old_amount <> new_amount
