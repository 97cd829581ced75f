WITH h AS (SELECT *, CAST(strftime(make_timestamp(epoch_us(date_log) + 25200000000), '%Y%m%d') AS INTEGER) AS run_day FROM history_search),
a AS (SELECT run_day, count(DISTINCT date_log) AS runs, count(*) AS row_count FROM h GROUP BY run_day),
d AS (SELECT run_day, count(*) AS n FROM (SELECT DISTINCT * FROM h) GROUP BY run_day)
SELECT a.run_day, a.runs, a.row_count, a.row_count - d.n AS duplicate_rows
FROM a JOIN d USING (run_day)
WHERE a.runs > 1 OR a.row_count - d.n > 0
