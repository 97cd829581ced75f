WITH l AS (SELECT merchant_id, product_id, trim(product_id, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM merchant_products),
k AS (SELECT DISTINCT product_id FROM (SELECT *, CASE WHEN strpos(rtrim(uri, '/'), '/') > 0 THEN string_split(rtrim(uri, '/'), '/')[-2] END AS product_id FROM tracking WHERE suffix(uri, '/direct.htm'))),
u AS (SELECT merchant_id, count(DISTINCT t) AS unknown_ids FROM l
      WHERE regexp_full_match(t, '[0-9]+') AND NOT EXISTS (SELECT 1 FROM k WHERE k.product_id = l.t) GROUP BY merchant_id),
f AS (SELECT merchant_id, count(*) AS lines, count(DISTINCT product_id) AS distinct_lines,
      count(*) FILTER (WHERE t = '') AS blank_lines, count(*) FILTER (WHERE product_id <> t) AS padded_lines,
      count(*) FILTER (WHERE t <> '' AND NOT regexp_full_match(t, '[0-9]+')) AS non_numeric_lines
      FROM l GROUP BY merchant_id)
SELECT f.*, coalesce(u.unknown_ids, 0) AS unknown_ids FROM f LEFT JOIN u USING (merchant_id)
