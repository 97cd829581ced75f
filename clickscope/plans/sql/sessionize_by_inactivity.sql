WITH d AS (SELECT user_id, "at", count(*) AS n FROM tracking WHERE user_id IS NOT NULL GROUP BY user_id, "at"),
g AS (SELECT *, CASE WHEN lag("at") OVER w IS NULL OR "at" - lag("at") OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY "at")),
v AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY "at" ROWS UNBOUNDED PRECEDING) AS vid FROM g)
SELECT user_id, min("at") AS visit_start, max("at") AS visit_end, CAST(sum(n) AS BIGINT) AS hits
FROM v
GROUP BY user_id, vid
