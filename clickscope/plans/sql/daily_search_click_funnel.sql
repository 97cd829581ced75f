WITH p AS (SELECT year_month, session_id,
    min(CASE WHEN CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END IS NOT NULL THEN "at" END) AS fs,
    max(CASE WHEN suffix(uri, '/direct.htm') THEN "at" END) AS lc
  FROM tracking WHERE session_id IS NOT NULL GROUP BY year_month, session_id)
SELECT year_month, count(*) AS sessions, count(fs) AS search_sessions, count(lc) AS click_sessions,
       count(*) FILTER (WHERE lc > fs) AS search_then_click_sessions
FROM p
GROUP BY year_month
