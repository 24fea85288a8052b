-- uses: download_requests
SELECT date, uid, count(*) AS row_count, sum(coalesce(fsize, 0))::BIGINT AS fsize_sum,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM download_requests
GROUP BY date, uid
