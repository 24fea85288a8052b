-- uses: measured_requests
WITH speeds AS (
    SELECT floor(seconds / 600)::BIGINT * 600 AS slot, speed FROM measured_requests WHERE seconds IS NOT NULL
),
slots AS (
    SELECT slot, count(*) AS n, list(speed ORDER BY speed)[(count(*) + 1) // 2] AS median FROM speeds GROUP BY slot
),
slow AS (
    SELECT *, slot - 600 * row_number() OVER (ORDER BY slot) AS run
    FROM slots
    WHERE median < (SELECT list(speed ORDER BY speed)[(count(*) + 1) // 2] / 2 FROM speeds)
)
SELECT min(slot) AS start_time, max(slot) + 600 AS end_time, sum(n)::BIGINT AS requests,
       min(median) AS worst_median
FROM slow
GROUP BY run
