-- uses: upload_requests
SELECT timestamp, path, request_uid, response_uid, bucket, key FROM upload_requests
