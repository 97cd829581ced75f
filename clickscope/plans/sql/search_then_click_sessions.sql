WITH s AS (SELECT session_id, min("at") AS first_search_at FROM tracking
           WHERE session_id IS NOT NULL AND CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END IS NOT NULL GROUP BY session_id)
SELECT s.session_id, s.first_search_at, min(t."at") AS first_click_at
FROM s JOIN tracking t ON t.session_id = s.session_id AND suffix(t.uri, '/direct.htm') AND t."at" > s.first_search_at
GROUP BY s.session_id, s.first_search_at
