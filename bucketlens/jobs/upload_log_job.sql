-- uses: parse_upload_log
SELECT * FROM parse_upload_log
