SELECT request_id,
       CASE WHEN group_code IS NULL THEN 'unknown_group'
            WHEN sub_group_code <> 0 THEN 'subgroup'
            WHEN coalesce(sub_group_name, '') = '' THEN 'group'
            ELSE 'fallback' END AS status,
       group_code, sub_group_code, url, dataset
FROM requests
