-- uses: download_requests, upload_requests
WITH requests AS (
    SELECT 'download' AS log_name, date, hour, seconds FROM download_requests
    UNION ALL
    SELECT 'upload', date, hour, seconds FROM upload_requests
),
lags AS (
    SELECT log_name, (epoch(date) / 3600 + hour - floor(seconds / 3600))::BIGINT AS lag_hours, count(*) AS row_count
    FROM requests
    WHERE seconds IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       sum(row_count) OVER (PARTITION BY log_name ORDER BY lag_hours)
           / sum(row_count) OVER (PARTITION BY log_name) AS cumulative_share
FROM lags
