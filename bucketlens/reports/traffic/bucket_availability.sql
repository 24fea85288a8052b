-- uses: download_requests
SELECT coalesce(bucket, '') AS bucket, coalesce(bucket_domains.uid, '') AS owner_uid, day,
       count(*) AS requests,
       count(*) FILTER (respcode = 404) AS not_found,
       count(*) FILTER (respcode BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (respcode >= 500) AS server_errors,
       1 - server_errors / requests AS availability
FROM download_requests LEFT JOIN bucket_domains USING (domain)
WHERE day IS NOT NULL AND respcode IS NOT NULL
GROUP BY 1, 2, 3
