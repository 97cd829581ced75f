WITH p AS (SELECT keyword, count(*) AS count FROM (SELECT CASE WHEN regexp_matches(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z') THEN lower(split_part(regexp_replace(regexp_extract(uri, '\A[^\n\r\x{85}\x{2028}\x{2029}]*/s/([^\n\r\x{85}\x{2028}\x{2029}]*)\.htm\z', 1), '^cat-[0-9]*/', ''), '/', 1)) END AS keyword FROM tracking WHERE year_month = 20250614)
      WHERE keyword IS NOT NULL GROUP BY keyword)
SELECT (SELECT coalesce(max(id), 0) FROM keywords) + row_number() OVER (ORDER BY keyword) AS id,
       20250614 AS year_month_date, keyword, CASE WHEN keyword IS NOT NULL THEN CAST((list_reduce(list_prepend(0::BIGINT, list_transform(regexp_extract_all(keyword, '(?s).'), lambda c: unicode(c)::BIGINT)), lambda h, c: CASE WHEN c < 65536 THEN h * 31 + c ELSE (h * 31 + 55296 + (c - 65536) // 1024) * 31 + 56320 + (c - 65536) % 1024 END % 4294967296) + 2147483648) % 4294967296 - 2147483648 AS INTEGER) END AS hash_value, count
FROM p
