-- uses: measured_requests
WITH classes AS (
    SELECT ('1' || repeat('0', length(fsize::VARCHAR) - 1))::BIGINT AS size_from,
           list_max([bound FOR bound IN [0, 100, 500, 1000, 5000, 10000] IF bound <= speed])::BIGINT AS speed_from
    FROM measured_requests
    WHERE resptime > 0
)
SELECT size_from, speed_from, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY size_from) AS share
FROM classes
GROUP BY size_from, speed_from
