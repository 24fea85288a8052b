WITH requests AS (
    SELECT 'download' AS log_name, date, reqheader, respheader, count(*) OVER () AS log_rows FROM download_log
    UNION ALL
    SELECT 'upload', date, reqheader, respheader, count(*) OVER () FROM upload_log
),
headers AS (
    SELECT *, unnest(['request', 'response']) AS side, unnest([reqheader, respheader]) AS header FROM requests
),
names AS (
    SELECT log_name, side, date, log_rows,
           unnest(
               CASE WHEN json_valid(header) AND regexp_matches(header, '^\s*\{')
                    THEN list_distinct(json_keys(header)) ELSE ['(unreadable)']
               END
           ) AS name
    FROM headers
)
SELECT log_name, side, name, count(*) AS row_count, count(*) / any_value(log_rows) AS share,
       min(date) AS first_date, max(date) AS last_date
FROM names
GROUP BY log_name, side, name
