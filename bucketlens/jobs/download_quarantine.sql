-- uses: download_requests
SELECT datetime AS timestamp, respcode, resptime, method, path, reqheader, respheader, date, hour,
       concat_ws(
           ',',
           CASE WHEN seconds IS NULL THEN 'bad_time' END,
           CASE WHEN fsize IS NULL OR fsize < 0 THEN 'bad_size' END,
           CASE WHEN resptime IS NULL OR resptime <= 0 THEN 'bad_duration' END,
           CASE WHEN (reqheader LIKE '{%}' AND respheader LIKE '{%}') IS NOT TRUE THEN 'bad_header' END
       ) AS reasons
FROM download_requests
WHERE reasons <> ''
