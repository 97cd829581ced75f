SELECT year_month, phrase, count(*) AS searches
FROM (SELECT year_month, CASE WHEN regexp_matches(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z') THEN lower(split_part(regexp_replace(regexp_extract(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z', 1), '^cat-[0-9]*/', ''), '/', 1)) END AS phrase FROM tracking)
WHERE phrase IS NOT NULL
GROUP BY year_month, phrase
