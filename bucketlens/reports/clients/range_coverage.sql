-- Counts open ranges from boundary to boundary; the bytes with at least one open are covered.
-- uses: download_requests
WITH parts AS (
    SELECT client, uid, key,
           regexp_extract(
               replace(content_range, '\', ''), '^bytes (\d{1,18})-(\d{1,18})/(\d{1,18})$', ['low', 'high', 'total']
           ) AS part,
           try_cast(part['low'] AS BIGINT) AS low, try_cast(part['high'] AS BIGINT) AS high,
           try_cast(part['total'] AS BIGINT) AS total_bytes
    FROM download_requests
    WHERE method = 'GET' AND respcode = 206 AND uid <> '' AND key <> '' AND has_client
),
boundaries AS (
    SELECT client, uid, key, total_bytes, unnest([low, high + 1]) AS byte, unnest([1, -1]) AS step
    FROM parts
    WHERE low <= high AND high < total_bytes
),
stretches AS (
    SELECT *, sum(step) OVER along AS open_ranges, lead(byte) OVER along - byte AS width
    FROM boundaries
    WINDOW along AS (PARTITION BY client, uid, key, total_bytes ORDER BY byte)
)
SELECT client, uid, key, total_bytes, count(*) FILTER (step = 1) AS requests,
       sum(open_ranges * width)::BIGINT AS requested_bytes,
       (sum(width) FILTER (open_ranges > 0))::BIGINT AS covered_bytes,
       covered_bytes = total_bytes AS complete
FROM stretches
GROUP BY client, uid, key, total_bytes
