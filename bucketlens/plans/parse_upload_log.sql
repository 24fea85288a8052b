-- uses: upload_requests
SELECT timestamp, respcode, resptime, path, host, user_agent, x_forward_for, x_real_ip, uid, bucket, key
FROM upload_requests
