-- uses: download_requests
WITH windows AS (
    SELECT uid, respcode, floor(seconds / 600)::BIGINT * 600 - unnest([0, 600, 1200]) AS window_start
    FROM download_requests
    WHERE uid <> '' AND respcode IS NOT NULL AND seconds IS NOT NULL
)
SELECT uid, window_start, count(*) AS requests, count(*) FILTER (respcode >= 500) AS server_errors
FROM windows
GROUP BY uid, window_start
HAVING server_errors >= 3 AND server_errors * 20 >= requests
