SELECT year_month, "at", CASE WHEN "at" IS NOT NULL THEN printf('%d-%d-%d %d:%d:%d+0700', year(make_timestamp(epoch_us("at") + 25200000000)), month(make_timestamp(epoch_us("at") + 25200000000)),
       day(make_timestamp(epoch_us("at") + 25200000000)), hour(make_timestamp(epoch_us("at") + 25200000000)), minute(make_timestamp(epoch_us("at") + 25200000000)), CAST(floor(second(make_timestamp(epoch_us("at") + 25200000000))) AS INTEGER)) END AS at_label
FROM tracking
