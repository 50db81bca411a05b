WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS products
    FROM (SELECT DISTINCT dataset, name FROM listing_rows WHERE name <> '')
)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, a.products AS products_a, b.products AS products_b,
       count(*) AS shared_products, count(*) / (a.products + b.products - count(*)) AS jaccard,
       count(*) / least(a.products, b.products) AS containment
FROM listed a JOIN listed b ON a.name = b.name AND a.dataset < b.dataset
GROUP BY a.dataset, b.dataset, a.products, b.products
