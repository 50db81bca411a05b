SELECT dataset, day, count(*) AS row_count, count(*) FILTER (is_food) AS food_rows, food_rows / row_count AS food_share,
       avg(is_food::INTEGER) FILTER (rank_no <= 10) AS top_ten_food_share
FROM listings GROUP BY dataset, day
