SELECT page_id, length(html)::INTEGER AS chars, md5(html) AS md5 FROM listing_pages WHERE html <> ''
