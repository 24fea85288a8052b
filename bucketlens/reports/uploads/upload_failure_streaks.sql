-- uses: upload_requests
WITH attempts AS (
    SELECT *, row_number() OVER along AS place, lead(seconds) OVER along AS next_time,
           count(*) FILTER (respcode < 400) OVER along AS successes
    FROM (
        SELECT DISTINCT timestamp, respcode, resptime, path, host, user_agent, x_forward_for, x_real_ip, uid,
                        bucket, key, seconds
        FROM upload_requests
        WHERE respcode IS NOT NULL AND uid <> '' AND x_real_ip <> '' AND seconds IS NOT NULL
    )
    WINDOW along AS (PARTITION BY uid, x_real_ip ORDER BY seconds, timestamp, respcode)
)
SELECT uid, x_real_ip, row_number() OVER (PARTITION BY uid, x_real_ip ORDER BY successes) AS streak,
       count(*) AS failures, min(seconds) AS start_time, max(seconds) AS end_time,
       last(respcode ORDER BY place) AS last_respcode, last(next_time ORDER BY place) AS recovered_time
FROM attempts
WHERE respcode >= 400
GROUP BY uid, x_real_ip, successes
HAVING count(*) >= 3
