SELECT count(*) AS matched_products, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS total_clicks
FROM (WITH c AS (SELECT product_id, count(*) AS clicks FROM (SELECT *, CASE WHEN strpos(rtrim(uri, '/'), '/') > 0 THEN string_split(rtrim(uri, '/'), '/')[-2] END AS product_id FROM tracking WHERE suffix(uri, '/direct.htm')) GROUP BY product_id)
SELECT c.product_id, c.clicks
FROM c JOIN merchant_products m ON m.product_id = c.product_id
WHERE m.merchant_id = 1)
