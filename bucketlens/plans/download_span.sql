-- The first epoch second of the download archive, and the first one after it.
SELECT min(epoch(date)::BIGINT + hour * 3600) AS span_start,
       max(epoch(date)::BIGINT + hour * 3600) + 3600 AS span_end
FROM download_log
