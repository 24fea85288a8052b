-- uses: download_requests, upload_requests
WITH downloads AS (
    SELECT uid, day, count(*) AS download_requests, count(*) FILTER (served) AS served_requests,
           sum(sent_bytes) FILTER (served AND x_from_cdn = '') AS direct_bytes,
           sum(sent_bytes) FILTER (served AND x_from_cdn <> '') AS cdn_bytes
    FROM (SELECT DISTINCT * EXCLUDE (date, hour) FROM download_requests)
    WHERE uid <> '' AND day IS NOT NULL
    GROUP BY uid, day
),
uploads AS (
    SELECT uid, day, count(*) AS upload_requests, count(*) FILTER (is_write) AS stored_uploads
    FROM (SELECT DISTINCT * EXCLUDE (date, hour) FROM upload_requests)
    WHERE uid <> '' AND day IS NOT NULL
    GROUP BY uid, day
)
SELECT uid, day,
       coalesce(download_requests, 0) AS download_requests,
       coalesce(served_requests, 0) AS served_requests,
       coalesce(direct_bytes, 0)::BIGINT AS direct_bytes,
       coalesce(cdn_bytes, 0)::BIGINT AS cdn_bytes,
       coalesce(upload_requests, 0) AS upload_requests,
       coalesce(stored_uploads, 0) AS stored_uploads
FROM downloads FULL JOIN uploads USING (uid, day)
