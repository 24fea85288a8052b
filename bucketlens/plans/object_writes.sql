-- The distinct seconds in which each object was stored.
-- uses: upload_requests
SELECT DISTINCT bucket, key, seconds AS upload_time FROM upload_requests WHERE is_write AND seconds IS NOT NULL
