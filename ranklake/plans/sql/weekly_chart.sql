WITH scores AS (
    SELECT dataset, week_start, name, sum(201 - rank_no)::BIGINT AS points, min(rank_no) AS best_rank,
           count(*) AS sighting_count
    FROM sightings WHERE rank_no <= 200 GROUP BY ALL
),
chart AS (
    SELECT dataset, week_start,
           row_number() OVER (PARTITION BY dataset, week_start ORDER BY points DESC, best_rank, name)::INTEGER AS position,
           name, points, best_rank, sighting_count
    FROM scores QUALIFY position <= 200
)
SELECT b.*, a.position AS previous_position
FROM chart b LEFT JOIN chart a ON (a.dataset, a.name, a.week_start + 7) = (b.dataset, b.name, b.week_start)
