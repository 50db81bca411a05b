WITH earlier AS (
    SELECT dataset, next_at AS captured_at, name, rank_no AS previous_rank, true AS was_there
    FROM sightings JOIN captures USING (dataset, captured_at) WHERE next_at IS NOT NULL
),
later AS (
    SELECT dataset, captured_at, name, rank_no AS current_rank,
           captured_at > min(captured_at) OVER (PARTITION BY dataset, name) AS seen_before
    FROM sightings JOIN captures USING (dataset, captured_at) QUALIFY previous_at IS NOT NULL
)
SELECT dataset, captured_at, name, previous_rank, current_rank, previous_rank - current_rank AS rank_gain,
       CASE WHEN seen_before IS NULL THEN 'left'
            WHEN was_there IS NULL THEN if(seen_before, 'returned', 'entered')
            WHEN rank_gain > 0 THEN 'up' WHEN rank_gain < 0 THEN 'down' WHEN rank_gain = 0 THEN 'same'
            ELSE 'unranked' END AS move
FROM earlier FULL JOIN later USING (dataset, captured_at, name)
