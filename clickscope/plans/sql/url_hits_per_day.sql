SELECT year_month, uri, count(*) AS hits
FROM tracking
WHERE uri IS NOT NULL
GROUP BY year_month, uri
