-- uses: upload_requests
SELECT bucket, key, min(seconds) OVER (PARTITION BY bucket, key) AS first_time, seconds AS last_time,
       uid, x_real_ip
FROM upload_requests
WHERE is_write AND seconds IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bucket, key ORDER BY seconds DESC, timestamp DESC, uid DESC, x_real_ip DESC
) = 1
