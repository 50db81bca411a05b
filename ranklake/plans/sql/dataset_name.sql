SELECT request_id, dataset FROM requests
