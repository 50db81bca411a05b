SELECT dataset, name, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS capture_count,
       min(rank_no) AS best_rank, bool_or(next_at IS NULL) AS is_open
FROM (SELECT *, capture_no - row_number() OVER (PARTITION BY dataset, name ORDER BY captured_at) AS streak
      FROM sightings JOIN captures USING (dataset, captured_at) WHERE rank_no <= 10)
GROUP BY dataset, name, streak
