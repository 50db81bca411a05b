SELECT request_id, r.url, if(page_id IS NULL, 'timed_out', 'served') AS status, page_id,
       (epoch_us(captured_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM requests r
LEFT JOIN (FROM listing_pages WHERE received_at <= captured_at + INTERVAL 1 HOUR) p
       ON p.url = r.url AND captured_at BETWEEN requested_at AND requested_at + INTERVAL 600 SECONDS
WHERE r.url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY captured_at, page_id) = 1
