WITH r AS (SELECT year_month, session_id, "at", CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END AS term, suffix(uri, '/direct.htm') AS is_click, CASE WHEN strpos(rtrim(uri, '/'), '/') > 0 THEN string_split(rtrim(uri, '/'), '/')[-2] END AS pid
           FROM tracking),
f AS (SELECT session_id, min("at") AS first_at FROM r WHERE term IS NOT NULL AND session_id IS NOT NULL GROUP BY session_id)
SELECT r.year_month, r.pid AS product_id, count(*) FILTER (r."at" > f.first_at) AS clicks_after_search, count(*) FILTER ((r."at" > f.first_at) IS NOT TRUE) AS other_clicks
FROM r LEFT JOIN f USING (session_id)
WHERE r.is_click
GROUP BY r.year_month, r.pid
