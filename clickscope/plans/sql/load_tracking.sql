SELECT year_month, "at", session_id, user_id, uri, referer, ip, website_id
FROM tracking
