-- uses: upload_requests
SELECT split_part(path, '/', 3) AS upload_id, coalesce(min(nullif(uid, '')), '') AS uid,
       min(seconds) AS start_time, max(seconds) AS end_time,
       count(DISTINCT path) FILTER (path LIKE '/piece/%' AND respcode = 200) AS pieces,
       count(*) FILTER (respcode >= 400) AS failed_requests,
       CASE WHEN bool_or(path LIKE '/complete/%' AND respcode = 200) THEN 'completed'
            WHEN max(seconds) + 86400 < (SELECT max(epoch(date) + hour * 3600) + 3600 FROM upload_log)
                THEN 'abandoned'
            ELSE 'open'
       END AS outcome
FROM upload_requests
WHERE seconds IS NOT NULL AND regexp_full_match(path, '/begin/[^/]+|/piece/[^/]+/\d+|/complete/[^/]+')
GROUP BY 1
