SELECT name, keyword_set, list(keyword ORDER BY keyword) AS matched_keywords, count(*)::INTEGER AS match_count
FROM (SELECT DISTINCT name FROM listing_rows)
JOIN (SELECT DISTINCT * FROM label_keywords WHERE keyword_set IS NOT NULL AND keyword <> '') ON contains(name, keyword)
GROUP BY name, keyword_set
