WITH l AS (SELECT * FROM keyword_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1)
SELECT k.id,
       CASE WHEN l.id IS NULL THEN k.year_month_date ELSE l.year_month_date END AS year_month_date,
       CASE WHEN l.id IS NULL THEN k.keyword ELSE l.keyword END AS keyword,
       CASE WHEN l.id IS NULL THEN k.hash_value ELSE l.hash_value END AS hash_value,
       CASE WHEN l.id IS NULL THEN k.count ELSE l.count END AS count
FROM keywords k LEFT JOIN l ON l.id = k.id
