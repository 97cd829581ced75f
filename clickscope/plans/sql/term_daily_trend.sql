WITH c AS (SELECT year_month, term, count(*) AS searches
FROM (SELECT *, CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END AS term FROM tracking WHERE contains(uri, 'http://shop.example/s/'))
WHERE term IS NOT NULL
GROUP BY year_month, term),
v AS (SELECT *, CASE WHEN year_month BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(year_month AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM c)
SELECT a.year_month, a.term, a.searches, coalesce(b.searches, 0) AS previous_searches, a.searches - coalesce(b.searches, 0) AS change
FROM v a LEFT JOIN v b ON b.term = a.term AND b.d + 1 = a.d
WHERE a.d IS NOT NULL
