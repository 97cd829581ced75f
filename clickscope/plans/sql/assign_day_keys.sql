SELECT seq, "at", CAST(strftime(make_timestamp(epoch_us("at") + 25200000000), '%Y%m%d') AS INTEGER) AS year_month
FROM tracking_feed
