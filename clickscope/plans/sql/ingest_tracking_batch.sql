SELECT CAST(strftime(make_timestamp(epoch_us("at") + 25200000000), '%Y%m%d') AS INTEGER) AS year_month, "at", session_id, user_id, uri, referer, ip, website_id
FROM tracking_feed
WHERE "at" IS NOT NULL
