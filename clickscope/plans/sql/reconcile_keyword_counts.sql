WITH v AS (SELECT year_month, CASE WHEN regexp_matches(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z') THEN lower(split_part(regexp_replace(regexp_extract(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z', 1), '^cat-[0-9]*/', ''), '/', 1)) END AS phrase FROM tracking WHERE try_strptime(CAST(year_month AS VARCHAR), '%Y%m%d') IS NOT NULL AND year_month BETWEEN 10000101 AND 99991231),
p AS (SELECT year_month, phrase, count(*) AS searches FROM v WHERE phrase IS NOT NULL GROUP BY ALL),
k AS (SELECT year_month_date, keyword, count(*) AS stored_rows, CAST(sum("count") AS BIGINT) AS stored_count FROM keywords
      WHERE keyword IS NOT NULL AND year_month_date IN (SELECT year_month FROM v) GROUP BY ALL)
SELECT coalesce(year_month, year_month_date) AS year_month, coalesce(phrase, keyword) AS phrase, coalesce(searches, 0) AS searches,
       coalesce(stored_rows, 0) AS stored_rows, stored_count
FROM p FULL JOIN k ON year_month = year_month_date AND phrase = keyword
WHERE NOT (coalesce(stored_rows, 0) = 1 AND stored_count IS NOT DISTINCT FROM coalesce(searches, 0))
