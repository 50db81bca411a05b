WITH sizes AS (SELECT dataset, captured_at, count(*) AS size FROM sightings GROUP BY ALL),
shifts AS (
    SELECT c.dataset, c.captured_at,
           row_number() OVER (PARTITION BY c.dataset, c.captured_at ORDER BY a.row_index)
               - row_number() OVER (PARTITION BY c.dataset, c.captured_at ORDER BY b.row_index) AS shift
    FROM captures c
    JOIN sightings a ON a.dataset = c.dataset AND a.captured_at = c.previous_at
    JOIN sightings b ON b.dataset = c.dataset AND b.captured_at = c.captured_at AND b.name = a.name
),
kept AS (SELECT dataset, captured_at, count(*) AS n, sum(shift * shift) AS squares FROM shifts GROUP BY ALL)
SELECT c.dataset, c.captured_at, previous_at, coalesce(n, 0) AS kept_count,
       coalesce(later.size, 0) - kept_count AS entered_count, coalesce(earlier.size, 0) - kept_count AS left_count,
       kept_count / nullif(kept_count + entered_count + left_count, 0) AS overlap,
       CASE WHEN n > 1 THEN 1 - 6 * squares / (n * (n * n - 1)) END AS order_correlation
FROM captures c
LEFT JOIN kept USING (dataset, captured_at)
LEFT JOIN sizes later USING (dataset, captured_at)
LEFT JOIN sizes earlier ON earlier.dataset = c.dataset AND earlier.captured_at = previous_at
WHERE previous_at IS NOT NULL
