-- uses: download_requests, upload_requests
WITH requests AS (
    SELECT 'download' AS log_name, user_agent, uid, respcode FROM download_requests
    UNION ALL
    SELECT 'upload', user_agent, uid, respcode FROM upload_requests
)
SELECT log_name,
       lower(replace(regexp_extract(user_agent, '^ *([^ /]*)', 1), '\', '')) AS product,
       regexp_extract(user_agent, '^ *[^ /]*/([^ ]*)', 1) AS version,
       count(*) AS requests, count(DISTINCT nullif(uid, '')) AS accounts,
       count(*) FILTER (respcode >= 400) / nullif(count(respcode), 0) AS failure_rate
FROM requests
GROUP BY 1, 2, 3
