SELECT group_name, position, g.group_code, sub_group_name, sub_group_code,
       sub_group_name IS NOT NULL
           AND position = min(position) OVER (PARTITION BY group_name, sub_group_name) AS is_first
FROM category_groups g LEFT JOIN tree_entries USING (group_name)
