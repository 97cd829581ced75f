SELECT id, keyword, replace(keyword, ' ', '+') AS encoded
FROM keywords
