SELECT name, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS row_count,
       count(DISTINCT dataset) AS list_count, min(rank_no) AS best_rank,
       first(sale_amount ORDER BY captured_at DESC, sale_amount) FILTER (sale_amount IS NOT NULL) AS latest_price
FROM listings WHERE name <> '' GROUP BY name
