-- uses: download_requests
SELECT date,
       CASE WHEN method IS DISTINCT FROM 'GET' THEN 'method'
            WHEN respcode IS NULL OR respcode NOT IN (200, 206) THEN 'status'
            WHEN fsize IS NULL OR fsize <= 100000 THEN 'size'
            WHEN resptime IS NULL OR resptime = 0 THEN 'duration'
            WHEN datetime IS NULL THEN 'datetime'
            ELSE 'qualified'
       END AS outcome,
       count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM download_requests
GROUP BY 1, 2
