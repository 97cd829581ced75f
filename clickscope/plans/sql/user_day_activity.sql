SELECT year_month, uri
FROM tracking
WHERE year_month = 20250614 AND contains(user_id, 'u42')
