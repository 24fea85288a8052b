-- uses: download_requests
WITH texts AS (
    SELECT date, uid, datetime, timestamp::VARCHAR AS timestamp, respcode::VARCHAR AS respcode,
           resptime::VARCHAR AS resptime, method, scheme, host, path, content_type, file_type,
           fsize::VARCHAR AS fsize, key, user_agent, x_forward_ip, x_from_cdn
    FROM download_requests
),
cells AS (
    SELECT *, CASE WHEN column_name IN ('timestamp', 'respcode', 'resptime', 'fsize') THEN '0' ELSE '' END AS fallback
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (date))))
)
SELECT date, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (cell = fallback) AS default_rows,
       count(DISTINCT cell) FILTER (cell <> fallback) AS distinct_values
FROM cells
GROUP BY date, column_name
