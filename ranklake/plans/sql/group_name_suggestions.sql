SELECT r.group_name, count(*) AS request_count,
       (SELECT min(g.group_name) FROM category_groups g WHERE damerau_levenshtein(g.group_name, r.group_name) = 1)
           AS suggestion
FROM requests r
WHERE group_code IS NULL AND r.group_name IS NOT NULL
GROUP BY r.group_name
