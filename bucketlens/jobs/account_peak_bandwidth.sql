-- uses: download_requests, download_span
WITH traffic AS (
    SELECT uid, floor(seconds / 300)::BIGINT * 300 AS slot, sum(sent_bytes)::BIGINT AS bytes
    FROM (SELECT DISTINCT * EXCLUDE (date, hour) FROM download_requests)
    WHERE served AND uid <> ''
      AND seconds >= (SELECT span_start FROM download_span) AND seconds < (SELECT span_end FROM download_span)
    GROUP BY ALL
),
every_slot AS (
    SELECT uid, unnest((SELECT range(span_start, span_end, 300) FROM download_span)) AS slot
    FROM (SELECT DISTINCT uid FROM traffic)
),
filled AS (
    SELECT uid, slot, coalesce(bytes, 0) AS bytes FROM every_slot LEFT JOIN traffic USING (uid, slot)
)
SELECT uid, sum(bytes)::BIGINT AS total_bytes, max(bytes) AS peak_bytes,
       first(slot ORDER BY bytes DESC, slot) AS peak_start,
       list(bytes ORDER BY bytes)[(95 * count(*) + 99) // 100] AS p95_bytes
FROM filled
GROUP BY uid
