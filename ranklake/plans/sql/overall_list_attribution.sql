SELECT o.captured_at, o.row_index, o.name, c.dataset AS category_dataset, c.captured_at AS category_captured_at,
       c.rank AS category_rank, c.sale_price AS category_sale_price
FROM (FROM sightings WHERE dataset = 'shop_all') o
LEFT JOIN (FROM sightings WHERE dataset <> 'shop_all') c
       ON c.name = o.name AND c.captured_at BETWEEN o.captured_at - INTERVAL 24 HOURS AND o.captured_at
QUALIFY row_number() OVER (PARTITION BY o.captured_at, o.row_index ORDER BY c.captured_at DESC, c.row_index, c.dataset) = 1
