-- uses: measured_requests
SELECT scheme, x_from_cdn, file_type, count(*) AS requests, avg(speed) AS mean_speed,
       sum(fsize) / nullif(sum(resptime), 0) AS pooled_speed
FROM measured_requests
GROUP BY CUBE (scheme, x_from_cdn, file_type)
HAVING count(*) > 0
