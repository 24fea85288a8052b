-- uses: download_requests
SELECT datetime AS timestamp, path, fsize_text, fsize FROM download_requests
