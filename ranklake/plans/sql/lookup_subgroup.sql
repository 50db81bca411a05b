SELECT request_id, group_name, sub_group_name, sub_group_code FROM requests
