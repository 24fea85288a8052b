-- uses: download_requests
WITH gets AS (
    SELECT seconds, respcode, count(*) OVER soon_after AS retries, bool_or(served) OVER soon_after AS got_through
    FROM download_requests
    WHERE method = 'GET' AND path IS NOT NULL AND seconds IS NOT NULL AND has_client
    WINDOW soon_after AS (
        PARTITION BY client, domain, split_part(path, '?', 1)
        ORDER BY seconds RANGE BETWEEN 1 FOLLOWING AND 300 FOLLOWING
    )
)
SELECT floor(seconds / 3600)::BIGINT * 3600 AS hour_start, count(*) AS server_errors,
       count(*) FILTER (retries > 0) AS retried, count(*) FILTER (got_through) AS recovered
FROM gets
WHERE respcode >= 500
GROUP BY 1
