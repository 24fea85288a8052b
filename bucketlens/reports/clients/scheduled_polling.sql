-- uses: download_requests
WITH polls AS (
    SELECT client, uid, key, seconds, bool_or(method = 'GET' AND respcode = 200) AS whole,
           seconds - lag(seconds) OVER (PARTITION BY client, uid, key ORDER BY seconds) AS gap
    FROM download_requests
    WHERE has_client AND uid <> '' AND key <> '' AND seconds IS NOT NULL
    GROUP BY client, uid, key, seconds
),
series AS (
    SELECT client, uid, key, list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS period_seconds, count(*) AS polls,
           count(*) FILTER (whole) AS full_fetches, min(seconds) AS first_time, max(seconds) AS last_time,
           list(gap) AS gaps
    FROM polls
    GROUP BY client, uid, key
)
SELECT * EXCLUDE (gaps)
FROM series
WHERE polls > 4 AND period_seconds >= 60
  AND 4 * len([gap FOR gap IN gaps IF 20 * abs(gap - period_seconds) <= period_seconds]) >= 3 * (polls - 1)
