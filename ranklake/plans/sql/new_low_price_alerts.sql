SELECT dataset, name, captured_at, sale_amount, min(sale_amount) OVER past AS previous_low,
       count(*) OVER past AS history_count, (previous_low - sale_amount) / previous_low AS drop_rate
FROM sightings WHERE sale_amount IS NOT NULL
WINDOW past AS (PARTITION BY dataset, name ORDER BY captured_at
                RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY history_count >= 3 AND 20 * sale_amount <= 19 * previous_low
