-- uses: download_requests
WITH visits AS (
    SELECT uid, key, regexp_extract(lower(replace(referer, '\', '')), '^https?://([^/:?#]*)', 1) AS site,
           count(*) OVER (PARTITION BY uid) AS account_requests
    FROM download_requests
    WHERE served AND uid <> ''
)
SELECT uid, site, count(*) AS requests, count(DISTINCT nullif(key, '')) AS objects,
       count(*) / any_value(account_requests) AS share
FROM visits
WHERE site <> '' AND NOT EXISTS (FROM bucket_domains AS own WHERE own.uid = visits.uid AND own.domain = site)
GROUP BY uid, site
