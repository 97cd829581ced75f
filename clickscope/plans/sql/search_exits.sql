WITH r AS (SELECT * FROM tracking WHERE session_id IS NOT NULL),
l AS (SELECT session_id, max("at") AS last_at FROM r GROUP BY session_id),
s AS (SELECT year_month, session_id, "at", CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END AS term FROM r WHERE contains(uri, 'http://shop.example/s/'))
SELECT s.year_month, s.term, count(*) AS searches, count(*) FILTER (WHERE s."at" >= l.last_at) AS exit_searches
FROM s JOIN l ON l.session_id = s.session_id
WHERE s.term IS NOT NULL
GROUP BY s.year_month, s.term
