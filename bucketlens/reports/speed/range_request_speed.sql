-- uses: measured_requests
SELECT date, respcode, count(*) AS requests, avg(speed) AS reported_mean, avg(sent_bytes / resptime) AS sent_mean,
       reported_mean / sent_mean AS overstatement
FROM measured_requests
WHERE resptime > 0 AND sent_bytes > 0
GROUP BY date, respcode
