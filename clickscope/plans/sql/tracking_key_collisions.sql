SELECT year_month, "at", sum(n) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM tracking GROUP BY ALL)
GROUP BY year_month, "at"
HAVING sum(n) > 1
