WITH tree AS (
    SELECT DISTINCT regexp_replace('shop_' || list, '[<>:"/\\|?*]', '_', 'g') AS dataset, true AS in_tree
    FROM (SELECT 'all' AS list
          UNION SELECT group_name FROM category_groups
          UNION SELECT group_name || '_' || sub_group_name FROM tree_entries WHERE sub_group_name IS NOT NULL)
)
SELECT dataset, count(in_tree) > 0 AS in_tree, count(captured_at) AS capture_count, max(captured_at) AS last_captured_at,
       CASE WHEN capture_count = 0 THEN 'never'
            WHEN last_captured_at < (SELECT max(captured_at) FROM captures) - INTERVAL 48 HOURS THEN 'stale'
            ELSE 'fresh' END AS status
FROM tree FULL JOIN captures USING (dataset) GROUP BY dataset
