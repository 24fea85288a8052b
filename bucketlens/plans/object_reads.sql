-- Served downloads with a valid time, and the bucket that their domain is bound to.
-- uses: download_requests
SELECT bucket, key, seconds, fsize, file_type
FROM download_requests JOIN bucket_domains USING (domain)
WHERE served AND key <> '' AND seconds IS NOT NULL
