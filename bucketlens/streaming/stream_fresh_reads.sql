-- uses: object_reads, object_writes
SELECT bucket, key, upload_time, count(*) AS downloads, min(seconds) AS first_read
FROM object_writes JOIN object_reads USING (bucket, key)
WHERE seconds BETWEEN upload_time AND upload_time + 600
GROUP BY bucket, key, upload_time
