SELECT * FROM (
  SELECT year_month, website_id, ip, count(*) AS hits,
         CAST(rank() OVER (PARTITION BY year_month, website_id ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM tracking WHERE website_id IS NOT NULL AND ip IS NOT NULL
  GROUP BY year_month, website_id, ip)
WHERE rank <= 5
