-- uses: parse_download_log
SELECT * FROM parse_download_log WHERE fsize > 100000
