SELECT year_month, CAST(hour(make_timestamp(epoch_us("at") + 25200000000)) AS INTEGER) AS hour, website_id, count(*) AS hits
FROM tracking
GROUP BY ALL
