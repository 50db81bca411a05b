SELECT run_id, strftime(started_at, '/shop/%Y/%m/%d/%H/%M') AS minute_folder,
       strftime(started_at, '%Y.%m.%d - %H:%M:%S') AS run_stamp
FROM load_runs
