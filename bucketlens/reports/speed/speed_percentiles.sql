-- uses: measured_requests
WITH hours AS (
    SELECT datetime[:13] AS datetime, count(*) AS requests, list(speed ORDER BY speed) AS speeds
    FROM measured_requests
    GROUP BY 1
)
SELECT datetime, requests, speeds[(5 * requests + 99) // 100] AS p05,
       speeds[(50 * requests + 99) // 100] AS p50, speeds[(95 * requests + 99) // 100] AS p95
FROM hours
