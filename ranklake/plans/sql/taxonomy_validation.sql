WITH entries AS (
    SELECT *, regexp_replace(sub_group_name, '[<>:"/\\|?*]', '_', 'g') AS file_name FROM tree_entries
)
SELECT group_name, -1 AS position, 'shared_group_code' AS problem, NULL::VARCHAR AS sub_group_name
FROM category_groups QUALIFY count(*) OVER (PARTITION BY group_code) > 1
UNION ALL
SELECT group_name, position, 'no_name', sub_group_name FROM entries WHERE coalesce(sub_group_name, '') = ''
UNION ALL
SELECT group_name, position, 'no_code', sub_group_name FROM entries WHERE coalesce(sub_group_code, 0) = 0
UNION ALL
SELECT group_name, position, 'shadowed', sub_group_name FROM entries e
WHERE EXISTS (FROM entries o
              WHERE o.group_name = e.group_name AND o.sub_group_name = e.sub_group_name AND o.position < e.position)
UNION ALL
SELECT group_name, position, 'shared_code', sub_group_name FROM entries
WHERE sub_group_code <> 0 QUALIFY count(*) OVER (PARTITION BY sub_group_code) > 1
UNION ALL
SELECT group_name, position, 'file_name_clash', sub_group_name FROM entries e
WHERE EXISTS (FROM entries o
              WHERE o.group_name = e.group_name AND o.file_name = e.file_name AND o.sub_group_name <> e.sub_group_name)
