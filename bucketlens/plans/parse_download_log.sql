-- uses: download_requests
SELECT uid, datetime, timestamp, respcode, resptime, method, scheme, host, path, content_type, file_type,
       fsize, key, user_agent, x_forward_ip, x_from_cdn
FROM download_requests
