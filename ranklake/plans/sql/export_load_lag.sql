SELECT file_id, w.folder, file_name,
       CASE WHEN run_id IS NOT NULL THEN 'seen' WHEN replaced_at IS NULL THEN 'waiting' ELSE 'overwritten' END AS status,
       run_id, (epoch_us(started_at) - epoch_us(written_at)) // 1000000 AS lag_seconds
FROM csv_writes w
LEFT JOIN load_runs r ON r.folder = w.folder AND started_at >= written_at
                     AND started_at < coalesce(replaced_at, 'infinity')
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY started_at, run_id) = 1
