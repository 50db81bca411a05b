SELECT run_id, file_name, file_id, octet_length(content) AS size_bytes, file_name[:-5] AS stem,
       strftime(started_at, '/shop/%Y/%m/%d/%H/%M/') || stem || '.snappy.parquet' AS snapshot_path,
       strftime(started_at, '%Y.%m.%d - %H:%M:%S') AS run_stamp
FROM load_runs JOIN export_files USING (folder)
WHERE written_at <= started_at AND regexp_full_match(file_name, '[^./][^/]*\.csv')
QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY written_at DESC, file_id DESC) = 1
