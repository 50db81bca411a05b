SELECT dataset, window_start, count(*) AS row_count, count(sale_amount) AS priced_rows, min(sale_amount) AS min_price,
       avg(sale_amount) AS mean_price, max(sale_amount) AS max_price
FROM (SELECT *, time_bucket(INTERVAL 6 HOURS, captured_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM listings WHERE NOT is_late)
GROUP BY dataset, window_start
