-- uses: download_requests, download_span
WITH busy_seconds AS (
    SELECT seconds AS began,
           unnest(range(
               greatest(seconds, (SELECT span_start FROM download_span)),
               least(seconds + resptime // 1000 + 1, (SELECT span_end FROM download_span))
           )) AS moment
    FROM download_requests
    WHERE seconds IS NOT NULL AND resptime >= 0
),
every_second AS (
    SELECT moment, count(began) AS in_flight, count(*) FILTER (began = moment) AS starts
    FROM (SELECT unnest(range(span_start, span_end)) AS moment FROM download_span)
    LEFT JOIN busy_seconds USING (moment)
    GROUP BY moment
)
SELECT floor(moment / 3600)::BIGINT * 3600 AS hour_start, sum(starts)::BIGINT AS started,
       max(in_flight) AS peak, first(moment ORDER BY in_flight DESC, moment) AS peak_time
FROM every_second
GROUP BY 1
