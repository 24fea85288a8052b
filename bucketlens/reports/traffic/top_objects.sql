-- uses: download_requests
WITH ranked AS (
    SELECT day, uid, key, count(*) AS requests, count(DISTINCT client) FILTER (has_client) AS clients,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, uid, key) AS position
    FROM download_requests
    WHERE served AND day IS NOT NULL AND uid <> '' AND key <> ''
    GROUP BY day, uid, key
)
SELECT today.day, today.position::INT AS position, today.uid, today.key, today.requests, today.clients,
       earlier.position AS previous_position
FROM ranked AS today
LEFT JOIN ranked AS earlier ON earlier.day = today.day - 1 AND earlier.uid = today.uid AND earlier.key = today.key
WHERE today.position <= 100
