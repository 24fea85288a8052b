-- uses: dump_records
SELECT file_name, count(*) AS lines, count(*) FILTER (accepted) AS restored,
       count(*) FILTER (trim(value, ' ') = '') AS blank,
       count(*) FILTER (NOT accepted AND trim(value, ' ') <> '') AS malformed,
       restored - count(DISTINCT value) FILTER (accepted) AS repeated,
       count(DISTINCT value) FILTER (accepted AND files > 1) AS also_elsewhere
FROM (SELECT *, count(DISTINCT file_name) OVER (PARTITION BY value) AS files FROM dump_records)
GROUP BY file_name
