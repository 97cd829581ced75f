SELECT min(seq) AS first_seq, "at", session_id, user_id, uri, referer, ip, website_id,
       count(*) AS deliveries, max(seq) AS last_seq
FROM tracking_feed
GROUP BY "at", session_id, user_id, uri, referer, ip, website_id
HAVING count(*) > 1
