WITH marked AS (
    SELECT *, captured_at > lag(captured_at) OVER (PARTITION BY name ORDER BY captured_at) + INTERVAL 36 HOURS AS after_gap
    FROM listings WHERE name <> '' AND NOT is_late
)
SELECT name, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS row_count, min(rank_no) AS best_rank
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY name ORDER BY captured_at) AS session_no FROM marked)
GROUP BY name, session_no
