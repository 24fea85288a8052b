-- The downloads that count towards speed, with their speed.
-- uses: download_requests
SELECT *, fsize / resptime AS speed
FROM download_requests
WHERE served AND fsize > 100000 AND datetime IS NOT NULL AND resptime <> 0
