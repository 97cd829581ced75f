WITH v AS (SELECT DISTINCT website_id, user_id, CASE WHEN year_month BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(year_month AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM tracking WHERE user_id <> ''),
w AS (SELECT website_id, user_id, d, CAST(unnest(range(30)) AS INTEGER) AS later FROM v WHERE d IS NOT NULL)
SELECT CAST(strftime(d + later, '%Y%m%d') AS INTEGER) AS day, website_id,
       count(DISTINCT user_id) FILTER (later = 0) AS daily, count(DISTINCT user_id) FILTER (later < 7) AS weekly, count(DISTINCT user_id) AS monthly
FROM w WHERE d + later <= (SELECT max(d) FROM v)
GROUP BY ALL
