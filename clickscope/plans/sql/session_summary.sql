SELECT session_id, count(*) AS hits, min("at") AS first_at, max("at") AS last_at, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END IS NOT NULL) AS searches, count(*) FILTER (WHERE suffix(uri, '/direct.htm')) AS clicks
FROM tracking
WHERE session_id IS NOT NULL
GROUP BY session_id
