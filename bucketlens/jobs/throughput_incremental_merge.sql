-- uses: measured_requests
SELECT datetime[:15] AS datetime, count(*) AS requests, sum(speed) AS speed_sum, avg(speed) AS mean_speed,
       min(date) AS first_date, max(date) AS last_date
FROM measured_requests
GROUP BY 1
