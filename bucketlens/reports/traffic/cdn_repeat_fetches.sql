-- uses: parse_download_log
WITH series AS (
    SELECT x_from_cdn, host, fsize,
           timestamp - lag(timestamp) OVER (PARTITION BY x_from_cdn, host, key, fsize ORDER BY timestamp) AS pause
    FROM (SELECT DISTINCT * FROM parse_download_log)
    WHERE method = 'GET' AND respcode = 200 AND fsize > 0 AND datetime IS NOT NULL AND timestamp IS NOT NULL
      AND '' NOT IN (x_from_cdn, host, key)
)
SELECT x_from_cdn, host, count(*) AS fetches, sum(fsize)::BIGINT AS fetched_bytes,
       count(*) FILTER (pause <= 3600) AS repeat_fetches,
       coalesce(sum(fsize) FILTER (pause <= 3600), 0)::BIGINT AS repeat_bytes
FROM series
GROUP BY x_from_cdn, host
