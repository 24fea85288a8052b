-- uses: upload_requests
WITH writes AS (
    SELECT bucket, key, seconds, max(try_cast(fsize AS HUGEINT)) AS size
    FROM upload_requests
    WHERE is_write AND seconds IS NOT NULL AND regexp_full_match(fsize, '\d{1,18}')
    GROUP BY ALL
),
days AS (
    SELECT bucket, midnight
    FROM (SELECT bucket, min(seconds) AS since FROM writes GROUP BY bucket)
    JOIN (
        SELECT unnest(generate_series(epoch(min(date))::BIGINT, epoch(max(date))::BIGINT, 86400)) AS midnight
        FROM upload_log
    ) ON since < midnight + 86400
),
levels AS (
    SELECT bucket, seconds, sum(sum(change)) OVER timeline AS total, lead(seconds) OVER timeline AS next_change
    FROM (
        SELECT bucket, seconds, size - lag(size, 1, 0) OVER (PARTITION BY bucket, key ORDER BY seconds) AS change
        FROM writes
        UNION ALL SELECT bucket, midnight, 0 FROM days
    )
    GROUP BY bucket, seconds
    WINDOW timeline AS (PARTITION BY bucket ORDER BY seconds)
)
SELECT bucket, make_timestamp(midnight * 1000000)::DATE AS day,
       try_cast(arg_max(total, seconds) AS BIGINT) AS closing_bytes,
       try_cast(max(total) AS BIGINT) AS peak_bytes,
       sum(total * (least(next_change, midnight + 86400) - seconds)) / 86400 AS mean_bytes
FROM days JOIN levels USING (bucket)
WHERE seconds BETWEEN midnight AND midnight + 86399
GROUP BY bucket, midnight
