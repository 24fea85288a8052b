-- uses: download_throughput
SELECT * FROM download_throughput
