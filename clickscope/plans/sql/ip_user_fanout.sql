SELECT ip, count(*) AS hits, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
       count(DISTINCT year_month) AS days
FROM tracking
WHERE ip IS NOT NULL
GROUP BY ip
