SELECT '/shop/' || strftime(started_at, '%Y/%m/%d/%H/%M/') || file_name[:-5] || '.snappy.parquet' AS snapshot_path,
       count(DISTINCT folder) AS folder_count, count(*) AS run_count,
       last(run_id ORDER BY started_at, run_id) AS last_run_id
FROM csv_writes JOIN load_runs USING (folder)
WHERE started_at >= written_at AND started_at < coalesce(replaced_at, 'infinity')
GROUP BY ALL HAVING folder_count > 1
