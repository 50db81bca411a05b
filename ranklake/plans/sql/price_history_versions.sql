WITH marked AS (
    SELECT *, sale_amount IS DISTINCT FROM lag(sale_amount) OVER series
              OR original_amount IS DISTINCT FROM lag(original_amount) OVER series AS starts_version
    FROM sightings WHERE sale_amount IS NOT NULL
    WINDOW series AS (PARTITION BY dataset, name ORDER BY captured_at)
),
numbered AS (
    SELECT *, sum(starts_version::INTEGER) OVER (PARTITION BY dataset, name ORDER BY captured_at) AS version_no FROM marked
)
SELECT dataset, name, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY dataset, name ORDER BY version_no) AS valid_to,
       original_amount, sale_amount, count(*) AS sighting_count
FROM numbered GROUP BY dataset, name, version_no, original_amount, sale_amount
