WITH c AS (SELECT CAST(strftime(make_timestamp(epoch_us("at") + 25200000000), '%Y%m%d') AS INTEGER) AS event_day, CASE WHEN strpos(rtrim(uri, '/'), '/') > 0 THEN string_split(rtrim(uri, '/'), '/')[-2] END AS product_id FROM tracking_feed
           WHERE "at" IS NOT NULL AND suffix(uri, '/direct.htm'))
SELECT c.event_day, m.merchant_id, count(*) AS clicks
FROM c JOIN (SELECT DISTINCT merchant_id, product_id FROM merchant_products) m
  ON m.product_id = c.product_id
GROUP BY c.event_day, m.merchant_id
