-- uses: measured_requests
SELECT datetime[:15] AS datetime, sum(speed)::FLOAT AS speed, count(*) AS count, avg(speed)::FLOAT AS mean_speed
FROM measured_requests
GROUP BY 1
