SELECT dataset, count(DISTINCT (group_name, sub_group_name)) AS spelling_count, count(*) AS request_count,
       count(DISTINCT url) AS url_count, last(request_id ORDER BY requested_at, request_id) AS last_request_id
FROM requests WHERE dataset IS NOT NULL
GROUP BY dataset HAVING spelling_count > 1
