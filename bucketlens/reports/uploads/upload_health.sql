-- uses: upload_requests
SELECT floor(seconds / 3600)::BIGINT * 3600 AS hour_start, host,
       CASE WHEN path = '/' THEN 'form' ELSE 'other' END AS kind,
       count(*) AS requests,
       count(*) FILTER (respcode BETWEEN 200 AND 299) AS succeeded,
       count(*) FILTER (respcode BETWEEN 400 AND 499) AS refused,
       count(*) FILTER (respcode >= 500) AS server_errors,
       (list(resptime ORDER BY resptime) FILTER (resptime >= 0))[
           (95 * count(*) FILTER (resptime >= 0) + 99) // 100
       ] AS p95_resptime
FROM upload_requests
WHERE seconds IS NOT NULL
GROUP BY 1, 2, 3
