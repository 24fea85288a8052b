-- uses: upload_requests
WITH writes AS (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY seconds) = 1 AS is_first
    FROM (
        SELECT DISTINCT timestamp, respcode, resptime, path, host, user_agent, x_forward_for, x_real_ip, uid,
                        bucket, key, seconds, day
        FROM upload_requests
        WHERE is_write AND seconds IS NOT NULL
    )
)
SELECT bucket, day, count(*) AS writes, count(*) FILTER (is_first) AS new_objects,
       count(*) FILTER (NOT is_first) AS overwrites,
       (sum(new_objects) OVER (PARTITION BY bucket ORDER BY day))::BIGINT AS total_objects
FROM writes
GROUP BY bucket, day
