WITH c AS (SELECT DISTINCT session_id, string_split(rtrim(uri, '/'), '/')[-2] AS p FROM tracking WHERE session_id IS NOT NULL AND suffix(uri, '/direct.htm')),
t AS (SELECT a.p AS product_id, b.p AS other_product_id, count(*) AS sessions FROM c a JOIN c b ON a.session_id = b.session_id AND a.p <> b.p GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY product_id ORDER BY sessions DESC) AS INTEGER) AS rank
FROM t QUALIFY rank <= 10
