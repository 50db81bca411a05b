WITH list_groups AS (
    SELECT dataset, coalesce(arg_max(group_name, length(group_name)), '(none)') AS group_name
    FROM (SELECT DISTINCT dataset FROM listing_rows)
    LEFT JOIN category_groups ON starts_with(dataset || '_', 'shop_' || group_name || '_')
    GROUP BY dataset
)
SELECT CASE grouping(group_name, dataset) WHEN 0 THEN 'dataset' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       group_name, dataset, count(*) AS row_count, count(DISTINCT nullif(name, '')) AS product_count,
       min(sale_amount) AS min_price, median(sale_amount) AS median_price, avg(sale_amount) AS mean_price,
       max(sale_amount) AS max_price,
       avg((original_amount - sale_amount) / original_amount) FILTER (original_amount > sale_amount) AS mean_discount
FROM listings JOIN list_groups USING (dataset) WHERE sale_amount IS NOT NULL
GROUP BY ROLLUP (group_name, dataset) HAVING count(*) > 0
