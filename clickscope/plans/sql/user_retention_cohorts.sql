WITH a AS (SELECT DISTINCT user_id, year_month, CASE WHEN year_month BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(year_month AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM tracking
           WHERE user_id IS NOT NULL AND user_id <> '' AND (CASE WHEN year_month BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(year_month AS VARCHAR), '%Y%m%d') AS DATE) END) IS NOT NULL),
f AS (SELECT user_id, min(year_month) AS first_day, min(d) AS fd FROM a GROUP BY user_id)
SELECT f.first_day, CAST(a.d - f.fd AS INTEGER) AS day_offset, count(*) AS users
FROM a JOIN f USING (user_id)
GROUP BY f.first_day, a.d - f.fd
