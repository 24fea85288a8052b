-- uses: download_requests
SELECT client, count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM download_requests
WHERE has_client
GROUP BY client
QUALIFY estimated_requests * 500 >= total_requests
