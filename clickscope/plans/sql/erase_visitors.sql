SELECT * FROM tracking
WHERE user_id IS NULL OR lower(trim(user_id, e' \t\r\n')) <> 'u42'
