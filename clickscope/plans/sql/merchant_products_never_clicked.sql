WITH k AS (SELECT DISTINCT product_id FROM (SELECT *, CASE WHEN strpos(rtrim(uri, '/'), '/') > 0 THEN string_split(rtrim(uri, '/'), '/')[-2] END AS product_id FROM tracking WHERE suffix(uri, '/direct.htm')))
SELECT DISTINCT merchant_id, product_id
FROM merchant_products m
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.product_id = m.product_id)
