-- uses: object_reads, object_writes
SELECT w.bucket, w.key, upload_time, count(seconds) AS downloads, min(seconds) AS first_read,
       max(seconds) AS last_read, min(seconds) - upload_time AS wait_seconds
FROM (SELECT bucket, key, min(upload_time) AS upload_time FROM object_writes GROUP BY ALL) AS w
LEFT JOIN object_reads AS r ON r.bucket = w.bucket AND r.key = w.key AND seconds >= upload_time
GROUP BY w.bucket, w.key, upload_time
