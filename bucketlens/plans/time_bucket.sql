SELECT timestamp AS datetime, left(timestamp, 10) AS day, left(timestamp, 13) AS hour,
       left(timestamp, 15) AS ten_minutes, left(timestamp, 16) AS minute, left(timestamp, 19) AS second
FROM download_log
