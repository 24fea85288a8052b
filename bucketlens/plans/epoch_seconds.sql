-- uses: download_requests
SELECT datetime, timestamp AS utc_seconds,
       CASE WHEN datetime IS NULL THEN 0 ELSE seconds - 8 * 3600 END AS zone_seconds
FROM download_requests
