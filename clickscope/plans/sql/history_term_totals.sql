WITH h AS (SELECT *, CAST(strftime(make_timestamp(epoch_us(date_log) + 25200000000), '%Y%m%d') AS INTEGER) AS run_day FROM history_search),
k AS (SELECT DISTINCT h.* FROM h JOIN (SELECT run_day, max(date_log) AS m FROM h GROUP BY run_day) l
      ON l.run_day = h.run_day AND l.m = h.date_log)
SELECT key_name, count(DISTINCT run_day) AS run_days, CAST(sum(total_count) AS BIGINT) AS total_searches,
       min(run_day) AS first_day, max(run_day) AS last_day
FROM k
GROUP BY key_name
