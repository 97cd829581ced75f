SELECT to_timestamp(CAST(floor(epoch_ms("at") / 60000) AS BIGINT) * 60) AS window_start, website_id, count(*) AS hits
FROM tracking_feed
WHERE "at" IS NOT NULL
GROUP BY ALL
