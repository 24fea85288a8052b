-- uses: upload_requests
SELECT timestamp, path, uid FROM upload_requests
