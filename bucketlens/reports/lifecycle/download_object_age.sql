-- uses: object_reads, object_writes
SELECT r.bucket,
       CASE WHEN upload_time IS NULL THEN 'unknown'
            WHEN seconds - upload_time < 60 THEN 'minute'
            WHEN seconds - upload_time < 3600 THEN 'hour'
            WHEN seconds - upload_time < 86400 THEN 'day'
            ELSE 'older'
       END AS age_class,
       count(*) AS requests, count(DISTINCT r.key) AS objects
FROM object_reads AS r
ASOF LEFT JOIN object_writes AS w ON r.bucket = w.bucket AND r.key = w.key AND seconds >= upload_time
GROUP BY 1, 2
