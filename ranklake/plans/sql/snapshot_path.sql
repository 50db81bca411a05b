SELECT dataset, captured_at, strftime(captured_at, '/shop/%Y/%m/%d/%H/%M/') || dataset || '.snappy.parquet' AS snapshot_path
FROM captures
