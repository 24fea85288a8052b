-- uses: measured_requests, download_span
WITH every_slot AS (
    SELECT unnest(range(span_start, span_end, 600)) AS slot_start FROM download_span
),
totals AS (
    SELECT floor(seconds / 600)::BIGINT * 600 AS slot_start, count(*) AS n, sum(speed) AS speed_sum
    FROM measured_requests
    GROUP BY 1
)
SELECT slot_start, coalesce(n, 0) AS requests, speed_sum / n AS mean_speed,
       sum(speed_sum) OVER last_hour / sum(n) OVER last_hour AS trailing_mean,
       lag(speed_sum / n, 144) OVER (ORDER BY slot_start) AS day_before_mean
FROM every_slot LEFT JOIN totals USING (slot_start)
WINDOW last_hour AS (ORDER BY slot_start ROWS 5 PRECEDING)
