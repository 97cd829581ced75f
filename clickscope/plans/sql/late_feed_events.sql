SELECT arrival_day, event_day, count(*) AS row_count, max(lag_ms) AS max_lag_ms
FROM (SELECT CAST(strftime(make_timestamp(epoch_us(received_at) + 25200000000), '%Y%m%d') AS INTEGER) AS arrival_day, CAST(strftime(make_timestamp(epoch_us("at") + 25200000000), '%Y%m%d') AS INTEGER) AS event_day,
             epoch_ms(received_at) - epoch_ms("at") AS lag_ms FROM tracking_feed WHERE "at" IS NOT NULL)
WHERE event_day < arrival_day
GROUP BY arrival_day, event_day
