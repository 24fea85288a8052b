-- uses: download_throughput
WITH downloads AS (
    SELECT left(timestamp, 15) AS datetime, count(*) AS n FROM download_log WHERE timestamp IS NOT NULL GROUP BY 1
),
uploads AS (
    SELECT left(timestamp, 15) AS datetime, count(*) AS n FROM upload_log WHERE timestamp IS NOT NULL GROUP BY 1
)
SELECT datetime, coalesce(downloads.n, 0) AS downloads, coalesce(uploads.n, 0) AS uploads,
       coalesce(count, 0) AS measured, speed::DOUBLE / count AS mean_speed
FROM downloads FULL JOIN uploads USING (datetime) LEFT JOIN download_throughput USING (datetime)
