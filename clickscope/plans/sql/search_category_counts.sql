SELECT year_month, regexp_extract(cap, '^cat-([0-9]*)/', 1) AS category, count(*) AS searches
FROM (SELECT year_month, regexp_extract(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z', 1) AS cap FROM tracking WHERE regexp_matches(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z'))
WHERE regexp_matches(cap, '^cat-[0-9]*/')
GROUP BY ALL
