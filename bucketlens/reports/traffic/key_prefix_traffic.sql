-- uses: download_requests
WITH objects AS (
    SELECT uid, key, count(*) AS n, max(greatest(fsize, 0)) AS bytes
    FROM download_requests
    WHERE served AND uid <> '' AND key <> ''
    GROUP BY uid, key
),
prefixes AS (
    SELECT *, unnest([left(key, i) FOR i IN range(length(key) + 1) IF i = 0 OR key[i] = '/']) AS prefix
    FROM objects
)
SELECT uid, prefix, (len(split(prefix, '/')) - 1)::INT AS depth, sum(n)::BIGINT AS requests,
       count(*) AS objects, sum(bytes)::BIGINT AS object_bytes
FROM prefixes
GROUP BY uid, prefix
