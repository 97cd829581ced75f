WITH p AS (SELECT year_month_date, keyword FROM (SELECT year_month AS year_month_date, CASE WHEN regexp_matches(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z') THEN lower(split_part(regexp_replace(regexp_extract(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z', 1), '^cat-[0-9]*/', ''), '/', 1)) END AS keyword FROM tracking WHERE try_strptime(CAST(year_month AS VARCHAR), '%Y%m%d') IS NOT NULL AND year_month BETWEEN 10000101 AND 99991231)
      WHERE keyword IS NOT NULL GROUP BY ALL),
k AS (SELECT year_month_date, count(*) AS n FROM keywords GROUP BY year_month_date)
SELECT p.year_month_date, count(*) AS phrases, coalesce(any_value(k.n), 0) AS rows_before,
       count(*) FILTER (WHERE NOT EXISTS (FROM keywords w WHERE w.year_month_date = p.year_month_date AND w.keyword = p.keyword)) AS rows_written
FROM p LEFT JOIN k ON k.year_month_date = p.year_month_date
GROUP BY p.year_month_date
