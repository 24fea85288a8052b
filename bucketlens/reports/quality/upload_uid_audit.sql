-- uses: upload_requests
SELECT date, CASE WHEN path = '/' THEN 'response' ELSE 'request' END AS source,
       CASE WHEN request_uid = '' AND response_uid = '' THEN 'neither'
            WHEN uid = '' THEN 'other_only'
            WHEN '' IN (request_uid, response_uid) THEN 'chosen_only'
            WHEN request_uid = response_uid THEN 'agree'
            ELSE 'conflict'
       END AS state,
       count(*) AS requests, count(DISTINCT nullif(uid, '')) AS accounts
FROM upload_requests
GROUP BY 1, 2, 3
