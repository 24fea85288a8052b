-- uses: upload_requests
WITH pauses AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY uid, x_real_ip ORDER BY seconds) AS pause
    FROM upload_requests
    WHERE uid <> '' AND x_real_ip <> '' AND seconds IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY uid, x_real_ip ORDER BY seconds) AS burst
    FROM pauses
)
SELECT uid, x_real_ip, min(seconds) AS start_time, max(seconds) AS end_time, count(*) AS requests,
       count(*) FILTER (respcode >= 400) AS failures
FROM numbered
GROUP BY uid, x_real_ip, burst
