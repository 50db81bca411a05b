WITH moves AS (
    SELECT b.dataset, b.day, b.name, a.rank_no AS previous_rank, b.rank_no AS current_rank,
           a.rank_no - b.rank_no AS rank_gain, if(rank_gain > 0, 'up', 'down') AS direction
    FROM closing_sightings a JOIN closing_sightings b ON (b.dataset, b.name, b.day) = (a.dataset, a.name, a.day + 1)
    WHERE a.rank_no <> b.rank_no
)
SELECT dataset, day, direction,
       row_number() OVER (PARTITION BY dataset, day, direction ORDER BY abs(rank_gain) DESC, current_rank, name)::INTEGER
           AS position,
       name, previous_rank, current_rank, rank_gain
FROM moves QUALIFY position <= 10
