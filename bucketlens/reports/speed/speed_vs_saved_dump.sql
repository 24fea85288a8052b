-- uses: measured_requests, saved_speeds
WITH saved AS (
    SELECT uid, count(*) AS saved_requests, avg(speed) AS saved_mean FROM saved_speeds WHERE uid <> '' GROUP BY uid
),
archived AS (
    SELECT uid, count(*) AS n, avg(speed) AS current_mean FROM measured_requests GROUP BY uid
)
SELECT uid, saved_requests, saved_mean, coalesce(n, 0) AS current_requests, current_mean,
       current_mean / nullif(saved_mean, 0) AS speed_ratio
FROM saved LEFT JOIN archived USING (uid)
