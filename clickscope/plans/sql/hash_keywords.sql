SELECT id, keyword, CASE WHEN keyword IS NOT NULL THEN CAST((list_reduce(list_prepend(0::BIGINT, list_transform(regexp_extract_all(keyword, '(?s).'), lambda c: unicode(c)::BIGINT)), lambda h, c: CASE WHEN c < 65536 THEN h * 31 + c ELSE (h * 31 + 55296 + (c - 65536) // 1024) * 31 + 56320 + (c - 65536) % 1024 END % 4294967296) + 2147483648) % 4294967296 - 2147483648 AS INTEGER) END AS key_hash
FROM keywords
