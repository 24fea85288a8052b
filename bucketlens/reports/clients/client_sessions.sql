-- uses: download_requests
WITH pauses AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY client, user_agent ORDER BY seconds) AS pause
    FROM download_requests
    WHERE seconds IS NOT NULL AND has_client
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY client, user_agent ORDER BY seconds) AS visit
    FROM pauses
)
SELECT client, user_agent, min(seconds) AS start_time, max(seconds) AS end_time, count(*) AS requests,
       count(DISTINCT (uid, key)) FILTER (key <> '') AS objects, count(*) FILTER (respcode >= 400) AS errors
FROM numbered
GROUP BY client, user_agent, visit
