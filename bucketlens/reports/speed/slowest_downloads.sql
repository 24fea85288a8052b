-- uses: measured_requests
SELECT uid,
       row_number() OVER (PARTITION BY uid ORDER BY speed, datetime, host, key, x_forward_ip, fsize)::INT AS position,
       speed, datetime, host, key, x_forward_ip, fsize, resptime
FROM measured_requests
WHERE resptime > 0 AND uid <> ''
QUALIFY position <= 10
