WITH stays AS (
    SELECT dataset, count(*)::INTEGER AS stay_length, max(closing_no) AS last_no
    FROM (SELECT *, closing_no - row_number() OVER (PARTITION BY dataset, name ORDER BY day) AS stay FROM closing_sightings)
    GROUP BY dataset, name, stay HAVING min(closing_no) > 1
),
lengths AS (
    SELECT dataset, stay_length, sum(count(*)) OVER (PARTITION BY dataset ORDER BY stay_length DESC)::BIGINT AS at_risk,
           count(*) FILTER (last_no < closes) AS ended, count(*) FILTER (last_no = closes) AS censored
    FROM stays JOIN (SELECT dataset, count(*) AS closes FROM closings GROUP BY ALL) USING (dataset)
    GROUP BY dataset, stay_length
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY dataset ORDER BY stay_length) AS survival FROM lengths
