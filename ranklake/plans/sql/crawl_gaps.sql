SELECT dataset, captured_at AS gap_start, next_at AS gap_end,
       (epoch_us(coalesce(next_at, (SELECT max(captured_at) FROM captures))) - epoch_us(captured_at)) // 1000000
           AS gap_seconds,
       usual_seconds
FROM captures
JOIN (SELECT dataset, quantile_disc((epoch_us(next_at) - epoch_us(captured_at)) // 1000000, 0.5) AS usual_seconds
      FROM captures GROUP BY dataset) USING (dataset)
WHERE gap_seconds > 2 * usual_seconds
