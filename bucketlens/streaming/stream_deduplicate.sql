SELECT DISTINCT timestamp, respcode, resptime, method, path, reqheader, respheader FROM upload_log
