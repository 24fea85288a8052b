-- uses: download_requests
SELECT datetime AS timestamp, path, referer, byte_range, content_length, etag, request_id, utype
FROM download_requests
