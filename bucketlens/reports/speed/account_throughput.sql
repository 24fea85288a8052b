-- uses: measured_requests
WITH speeds AS (
    SELECT uid, datetime[:15] AS slot, speed, avg(speed) OVER (PARTITION BY datetime[:15]) AS service_mean
    FROM measured_requests
)
SELECT uid, slot AS datetime, count(*) AS requests, sum(speed) AS speed_sum, avg(speed) AS mean_speed,
       any_value(service_mean) AS service_mean
FROM speeds
GROUP BY uid, slot
