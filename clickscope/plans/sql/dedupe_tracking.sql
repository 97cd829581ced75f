SELECT DISTINCT *
FROM tracking
