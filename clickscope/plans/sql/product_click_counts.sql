SELECT product_id, count(*) AS clicks
FROM (SELECT *, CASE WHEN strpos(rtrim(uri, '/'), '/') > 0 THEN string_split(rtrim(uri, '/'), '/')[-2] END AS product_id FROM tracking WHERE suffix(uri, '/direct.htm') AND year_month = 20250614)
GROUP BY product_id
