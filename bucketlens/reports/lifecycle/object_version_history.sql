-- uses: object_reads
WITH sightings AS (
    SELECT bucket, key, seconds, fsize, file_type, count(*) AS n,
           (fsize, file_type) IS DISTINCT FROM lag((fsize, file_type)) OVER along AS changed
    FROM object_reads
    WHERE fsize > 0 AND file_type <> ''
    GROUP BY bucket, key, seconds, fsize, file_type
    WINDOW along AS (PARTITION BY bucket, key ORDER BY seconds, fsize, file_type)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY bucket, key ORDER BY seconds, fsize, file_type) AS version
    FROM sightings
)
SELECT bucket, key, version, fsize, file_type, min(seconds) AS valid_from,
       lead(min(seconds)) OVER (PARTITION BY bucket, key ORDER BY version) AS valid_to, sum(n)::BIGINT AS requests
FROM numbered
GROUP BY bucket, key, version, fsize, file_type
