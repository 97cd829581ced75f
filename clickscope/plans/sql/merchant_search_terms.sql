WITH r AS (SELECT session_id, "at", CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END AS term, suffix(uri, '/direct.htm') AS is_click, CASE WHEN strpos(rtrim(uri, '/'), '/') > 0 THEN string_split(rtrim(uri, '/'), '/')[-2] END AS pid
           FROM tracking WHERE session_id IS NOT NULL),
s AS (SELECT DISTINCT session_id, "at", term FROM r WHERE term IS NOT NULL),
c AS (SELECT session_id, "at", pid FROM r WHERE is_click),
l AS (SELECT c.session_id, c.pid, (SELECT max(s."at") FROM s WHERE s.session_id = c.session_id AND s."at" < c."at") AS last_at FROM c)
SELECT m.merchant_id, s.term, count(*) AS clicks
FROM l JOIN s ON s.session_id = l.session_id AND s."at" = l.last_at JOIN (SELECT DISTINCT merchant_id, product_id FROM merchant_products) m ON m.product_id = l.pid
GROUP BY m.merchant_id, s.term
