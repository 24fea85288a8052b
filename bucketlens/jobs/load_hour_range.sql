SELECT timestamp, respcode, resptime, method, path, reqheader, respheader, date, hour
FROM download_log
WHERE date + to_hours(hour) BETWEEN TIMESTAMP '2024-02-27 22:00:00' AND TIMESTAMP '2024-03-01 01:00:00'
