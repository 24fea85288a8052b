SELECT timestamp, respcode, resptime, method, path, reqheader, respheader,
       min(date) AS date, first(hour ORDER BY date, hour) AS hour, count(*) AS copies
FROM download_log
GROUP BY ALL
