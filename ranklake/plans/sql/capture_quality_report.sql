WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, captured_at, rank_no) AS same_rank,
           count(*) OVER (PARTITION BY dataset, captured_at, name) AS same_name
    FROM listings
),
delivered AS (SELECT dataset, captured_at, count(*) AS delivered_rows FROM listing_rows GROUP BY ALL)
SELECT dataset, captured_at, count(*) AS row_count, delivered_rows - count(*) AS repeated_rows,
       count(*) - count(rank_no) AS invalid_ranks,
       coalesce(max(rank_no), 0) - count(DISTINCT rank_no) AS missing_ranks,
       count(DISTINCT rank_no) FILTER (same_rank > 1) AS shared_ranks,
       count(DISTINCT name) FILTER (same_name > 1 AND name <> '') AS repeated_names,
       count(*) - count(sale_amount) AS unpriced_rows,
       count(*) < median(count(*)) OVER (PARTITION BY dataset) / 2 AS is_short
FROM counted JOIN delivered USING (dataset, captured_at)
GROUP BY dataset, captured_at, delivered_rows
