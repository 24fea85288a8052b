-- uses: download_requests
WITH objects AS (
    SELECT uid, key, count(*) AS requests, max(fsize) AS fsize
    FROM download_requests
    WHERE served AND fsize > 0 AND uid <> '' AND key <> ''
    GROUP BY uid, key
)
SELECT *, row_number() OVER so_far AS position, (sum(fsize) OVER so_far)::BIGINT AS cumulative_bytes,
       sum(requests) OVER so_far / sum(requests) OVER () AS cumulative_share
FROM objects
WINDOW so_far AS (ORDER BY requests DESC, fsize, uid, key)
