SELECT year_month_date, count(*) AS row_count, count(DISTINCT keyword) AS distinct_keywords,
       CAST(coalesce(sum(count), 0) AS BIGINT) AS total_count, count(*) FILTER (WHERE count IS NULL) AS null_counts
FROM keywords
GROUP BY year_month_date
