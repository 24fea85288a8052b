-- uses: upload_requests
SELECT timestamp, path, request_token, response_token, rs_info, utype, fsize, hash FROM upload_requests
