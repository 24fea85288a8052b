-- uses: parse_download_log
SELECT * FROM parse_download_log WHERE respcode IN (200, 206)
