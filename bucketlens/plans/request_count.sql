-- uses: download_throughput
SELECT datetime, count FROM download_throughput
