SELECT timestamp, respcode, resptime, method, path, reqheader, respheader, date, hour FROM upload_log
