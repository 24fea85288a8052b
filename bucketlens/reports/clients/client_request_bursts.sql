-- uses: download_requests
WITH windows AS (
    SELECT client, seconds, respcode,
           count(*) OVER (PARTITION BY client ORDER BY seconds RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n
    FROM download_requests
    WHERE seconds IS NOT NULL AND has_client
)
SELECT client, max(n) AS peak_requests, first(seconds ORDER BY n DESC, seconds) AS peak_start,
       count(*) AS requests, count(*) FILTER (respcode = 404) AS not_found
FROM windows
GROUP BY client
HAVING max(n) >= 20
