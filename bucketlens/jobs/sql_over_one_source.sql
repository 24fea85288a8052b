-- uses: download_requests, upload_requests, restore_row_text
SELECT view_name, uid, respcode, count(*) AS requests, avg(resptime) AS mean_resptime
FROM (
    SELECT 'parsed_req_io_log' AS view_name, uid, respcode, resptime FROM download_requests
    UNION ALL SELECT 'parsed_up_log', uid, respcode, resptime FROM upload_requests
    UNION ALL SELECT 'parsedtslog', uid, respcode, resptime FROM restore_row_text
)
GROUP BY ALL
