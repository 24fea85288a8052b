-- uses: download_requests
SELECT domain, listed.uid AS owner_uid, count(*) AS requests,
       count(*) FILTER (request.uid NOT IN ('', listed.uid)) AS foreign_requests,
       min(date) AS first_date, max(date) AS last_date
FROM download_requests AS request LEFT JOIN bucket_domains AS listed USING (domain)
WHERE domain <> ''
GROUP BY 1, 2
HAVING owner_uid IS NULL OR foreign_requests > 0
