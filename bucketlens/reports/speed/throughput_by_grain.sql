-- uses: measured_requests
WITH slots AS (
    SELECT unnest(['day', 'hour', 'ten_minutes', 'minute', 'second']) AS grain,
           left(datetime, unnest([10, 13, 15, 16, 19])) AS datetime, speed
    FROM measured_requests
)
SELECT grain, datetime, count(*) AS requests, sum(speed) AS speed_sum, avg(speed) AS mean_speed
FROM slots
GROUP BY grain, datetime
