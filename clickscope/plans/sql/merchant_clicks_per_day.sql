WITH c AS (SELECT year_month, product_id, count(*) AS clicks FROM (SELECT *, CASE WHEN strpos(rtrim(uri, '/'), '/') > 0 THEN string_split(rtrim(uri, '/'), '/')[-2] END AS product_id FROM tracking WHERE suffix(uri, '/direct.htm')) GROUP BY year_month, product_id)
SELECT c.year_month, m.merchant_id, count(*) AS matched_products, CAST(sum(c.clicks) AS BIGINT) AS total_clicks
FROM c JOIN merchant_products m ON m.product_id = c.product_id
GROUP BY c.year_month, m.merchant_id
