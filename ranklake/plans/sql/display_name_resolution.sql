WITH asked AS (
    SELECT DISTINCT request_id,
           nullif(lower(trim(nfc_normalize(group_name), ' ')), '') AS wanted_group,
           nullif(lower(trim(nfc_normalize(sub_group_name), ' ')), '') AS wanted_sub_group
    FROM crawl_requests
),
grouped AS (
    SELECT asked.*, group_name, group_code,
           CASE WHEN group_name IS NULL THEN 'none'
                WHEN wanted_group = lower(trim(nfc_normalize(group_name), ' ')) THEN 'key'
                ELSE 'display_name' END AS matched_by
    FROM asked LEFT JOIN category_groups
      ON wanted_group IN (lower(trim(nfc_normalize(group_name), ' ')), lower(trim(nfc_normalize(display_name), ' ')))
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY matched_by <> 'key', group_name) = 1
)
SELECT request_id, matched_by, g.group_name, g.group_code, sub_group_name, sub_group_code
FROM grouped g LEFT JOIN tree_entries e
  ON e.group_name = g.group_name
 AND wanted_sub_group IN (lower(trim(nfc_normalize(sub_group_name), ' ')), lower(trim(nfc_normalize(display_name), ' ')))
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY wanted_sub_group IS DISTINCT FROM lower(trim(nfc_normalize(sub_group_name), ' ')), position
) = 1
