WITH s AS (SELECT DISTINCT session_id, "at", term FROM (SELECT *, CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END AS term FROM tracking WHERE contains(uri, 'http://shop.example/s/') AND session_id IS NOT NULL) WHERE term IS NOT NULL),
n AS (SELECT a.session_id, a."at", a.term, (SELECT min(b."at") FROM s b WHERE b.session_id = a.session_id AND b."at" > a."at") AS next_at FROM s a)
SELECT n.term, b.term AS next_term, count(*) AS refinements
FROM n JOIN s b ON b.session_id = n.session_id AND b."at" = n.next_at
WHERE b.term <> n.term AND n.next_at - n."at" <= INTERVAL 10 MINUTE
GROUP BY n.term, b.term
