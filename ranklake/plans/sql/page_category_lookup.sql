WITH addresses AS (
    SELECT page_id, regexp_extract(url, '^[^?#]*') = 'https://shop.example/best' AS is_list,
           string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&') AS parameters
    FROM listing_pages
),
codes AS (
    SELECT page_id, is_list,
           [p[11:] FOR p IN parameters IF split_part(p, '=', 1) = 'groupCode'][1] AS code,
           [p[14:] FOR p IN parameters IF split_part(p, '=', 1) = 'subGroupCode'][1] AS sub_code
    FROM addresses
)
SELECT page_id,
       CASE WHEN is_list AND code IS NULL THEN 'overall'
            WHEN g.group_name IS NULL THEN 'unknown'
            WHEN position IS NULL THEN 'group'
            ELSE 'subgroup' END AS list_kind,
       g.group_name, sub_group_name
FROM codes
LEFT JOIN category_groups g ON is_list AND g.group_code::VARCHAR = code
LEFT JOIN tree_entries e ON e.group_name = g.group_name AND e.sub_group_code::VARCHAR = sub_code
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY position IS NULL, g.group_name, position) = 1
