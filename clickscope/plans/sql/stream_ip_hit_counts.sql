SELECT CAST(strftime(make_timestamp(epoch_us("at") + 25200000000), '%Y%m%d') AS INTEGER) AS event_day, website_id, ip, count(*) AS hits
FROM tracking_feed
WHERE "at" IS NOT NULL
GROUP BY ALL
