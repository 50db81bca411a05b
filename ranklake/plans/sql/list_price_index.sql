WITH relatives AS (
    SELECT b.dataset, b.day, b.sale_amount / a.sale_amount AS price_relative
    FROM closing_sightings a
    JOIN closing_sightings b ON (b.dataset, b.name, b.closing_no) = (a.dataset, a.name, a.closing_no + 1)
    WHERE b.sale_amount <= 3 * a.sale_amount AND a.sale_amount <= 3 * b.sale_amount
),
factors AS (
    SELECT dataset, day, count(price_relative) AS matched_count, coalesce(geomean(price_relative), 1) AS daily_factor
    FROM closings LEFT JOIN relatives USING (dataset, day) GROUP BY dataset, day
)
SELECT *, 100 * product(daily_factor) OVER (PARTITION BY dataset ORDER BY day) AS price_index FROM factors
