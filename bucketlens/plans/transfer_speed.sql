-- uses: download_requests
SELECT datetime, fsize, resptime, fsize / nullif(resptime, 0) AS speed FROM download_requests
