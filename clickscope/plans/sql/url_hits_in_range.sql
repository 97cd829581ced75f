SELECT count(*) AS hits
FROM tracking
WHERE "at" > TIMESTAMPTZ '2025-05-31 17:00:00+00' AND "at" < TIMESTAMPTZ '2025-06-30 16:59:59+00'
  AND year_month BETWEEN 20250601 AND 20250630 AND uri = 'http://shop.example/'
