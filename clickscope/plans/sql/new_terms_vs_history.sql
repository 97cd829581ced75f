SELECT term, count(*) AS searches
FROM (SELECT *, CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END AS term FROM tracking WHERE contains(uri, 'http://shop.example/s/') AND year_month = 20250614)
WHERE term IS NOT NULL AND term NOT IN (SELECT key_name FROM history_search WHERE key_name IS NOT NULL)
GROUP BY term
