SELECT request_id, regexp_replace(group_name, '[<>:"/\\|?*]', '_', 'g') AS group_name,
       regexp_replace(sub_group_name, '[<>:"/\\|?*]', '_', 'g') AS sub_group_name
FROM requests
