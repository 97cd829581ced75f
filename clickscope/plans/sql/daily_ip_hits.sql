SELECT ip, count(*) AS hits
FROM tracking
WHERE year_month = 20250614 AND website_id = 1
GROUP BY ip
