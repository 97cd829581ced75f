SELECT * FROM (
  SELECT year_month, uri, count(*) AS hits,
         CAST(rank() OVER (PARTITION BY year_month ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM tracking WHERE uri IS NOT NULL
  GROUP BY year_month, uri)
WHERE rank <= 10
