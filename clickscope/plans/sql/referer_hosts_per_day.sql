SELECT year_month, CASE WHEN regexp_matches(referer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)') THEN lower(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) END AS referer_host,
       count(*) AS hits, count(DISTINCT user_id) AS users
FROM tracking
GROUP BY ALL
