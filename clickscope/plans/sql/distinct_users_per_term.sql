SELECT year_month, term, count(*) AS searches, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users
FROM (SELECT *, CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END AS term FROM tracking WHERE contains(uri, 'http://shop.example/s/'))
WHERE term IS NOT NULL
GROUP BY year_month, term
