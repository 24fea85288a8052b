-- uses: download_throughput
SELECT datetime, speed FROM download_throughput
