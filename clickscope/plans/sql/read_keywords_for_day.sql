SELECT id, year_month_date, keyword, hash_value, count
FROM keywords
WHERE year_month_date = 20250315
