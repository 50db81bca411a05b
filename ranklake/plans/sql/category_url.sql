SELECT request_id, url FROM requests
