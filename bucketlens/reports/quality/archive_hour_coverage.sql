WITH filed AS (
    SELECT 'download' AS log_name, date + to_hours(hour) AS folder, count(*) AS n FROM download_log GROUP BY 2
    UNION ALL
    SELECT 'upload', date + to_hours(hour), count(*) FROM upload_log GROUP BY 2
),
expected AS (
    SELECT unnest(['download', 'upload']) AS log_name, folder
    FROM (SELECT unnest(generate_series(min(folder), max(folder), INTERVAL 1 HOUR)) AS folder FROM filed)
)
SELECT log_name, folder::DATE AS date, hour(folder)::INT AS hour, coalesce(n, 0) AS row_count, n IS NULL AS missing,
       lag(coalesce(n, 0), 24) OVER (PARTITION BY log_name ORDER BY folder) AS day_before_count
FROM expected LEFT JOIN filed USING (log_name, folder)
