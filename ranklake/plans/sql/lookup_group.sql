SELECT request_id, group_name, group_code FROM requests
