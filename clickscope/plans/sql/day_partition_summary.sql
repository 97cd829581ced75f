SELECT year_month, count(*) AS row_count, min("at") AS min_at, max("at") AS max_at,
       count(*) FILTER (WHERE CAST(strftime(make_timestamp(epoch_us("at") + 25200000000), '%Y%m%d') AS INTEGER) IS DISTINCT FROM year_month) AS misplaced
FROM tracking
GROUP BY year_month
