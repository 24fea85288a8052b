-- uses: download_requests, object_writes
WITH misses AS (
    SELECT bucket, key, host, datetime, seconds
    FROM download_requests JOIN bucket_domains USING (domain)
    WHERE method IN ('GET', 'HEAD') AND respcode = 404 AND seconds IS NOT NULL
)
SELECT m.bucket, m.key, host, datetime, upload_time, seconds - upload_time AS seconds_after
FROM misses AS m
ASOF JOIN object_writes AS w ON m.bucket = w.bucket AND m.key = w.key AND seconds >= upload_time
WHERE seconds_after <= 300
