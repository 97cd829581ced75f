SELECT *, list_filter([
    CASE WHEN CAST(strftime(make_timestamp(epoch_us("at") + 25200000000), '%Y%m%d') AS INTEGER) IS DISTINCT FROM year_month THEN 'day_mismatch' END,
    CASE WHEN website_id IS NULL OR website_id <= 0 THEN 'no_website' END,
    CASE WHEN ip IS NULL OR trim(ip, ' ' || chr(9) || chr(13) || chr(10)) = '' OR trim(ip, ' ' || chr(9) || chr(13) || chr(10)) = 'unknown' THEN 'no_ip' END,
    CASE WHEN uri IS NULL OR uri = '' THEN 'no_uri' END], lambda x: x IS NOT NULL) AS problems
FROM tracking
