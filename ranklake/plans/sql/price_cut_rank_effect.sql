SELECT a.dataset,
       CASE WHEN 5 * b.sale_amount <= 4 * a.sale_amount THEN 'deep_cut'
            WHEN b.sale_amount < a.sale_amount THEN 'cut'
            WHEN b.sale_amount = a.sale_amount THEN 'same'
            ELSE 'raised' END AS price_move,
       count(*) AS pair_count, avg(a.rank_no - b.rank_no) AS mean_rank_gain,
       avg((a.rank_no > b.rank_no)::INTEGER) AS climbed_share
FROM closing_sightings a JOIN closing_sightings b ON (b.dataset, b.name, b.day) = (a.dataset, a.name, a.day + 1)
WHERE a.rank_no - b.rank_no IS NOT NULL AND a.sale_amount - b.sale_amount IS NOT NULL
GROUP BY ALL
