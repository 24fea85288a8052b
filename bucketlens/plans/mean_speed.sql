-- uses: download_throughput
SELECT datetime, mean_speed FROM download_throughput
