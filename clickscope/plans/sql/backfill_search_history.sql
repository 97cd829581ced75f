SELECT term AS key_name, CASE WHEN term IS NOT NULL THEN CAST((list_reduce(list_prepend(0::BIGINT, list_transform(regexp_extract_all(term, '(?s).'), lambda c: unicode(c)::BIGINT)), lambda h, c: CASE WHEN c < 65536 THEN h * 31 + c ELSE (h * 31 + 55296 + (c - 65536) // 1024) * 31 + 56320 + (c - 65536) % 1024 END % 4294967296) + 2147483648) % 4294967296 - 2147483648 AS INTEGER) END AS key_hash, count(*) AS total_count,
       to_timestamp(epoch(CAST(CASE WHEN year_month BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(year_month AS VARCHAR), '%Y%m%d') AS DATE) END AS TIMESTAMP)) + 68400) AS date_log, 1 AS web_id
FROM (SELECT *, CASE WHEN strpos(uri, 'uri=http://shop.example/s/') > 0 AND regexp_matches(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '[^,^*/+\-&=<>%(){};.]') THEN regexp_extract(split_part(substr(uri, strpos(uri, 'uri=http://shop.example/s/') + 26), 'uri=http://shop.example/s/', 1), '^[^,^*/+\-&=<>%(){};.]*', 0) END AS term FROM tracking WHERE contains(uri, 'http://shop.example/s/'))
WHERE term IS NOT NULL AND (CASE WHEN year_month BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(year_month AS VARCHAR), '%Y%m%d') AS DATE) END) IS NOT NULL
GROUP BY year_month, term
