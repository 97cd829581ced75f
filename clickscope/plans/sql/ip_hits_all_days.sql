SELECT year_month, website_id, ip, count(*) AS hits
FROM tracking
GROUP BY year_month, website_id, ip
