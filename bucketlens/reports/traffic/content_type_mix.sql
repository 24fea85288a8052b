-- uses: download_requests
SELECT lower(trim(replace(split_part(content_type, ';', 1), '\', ''), ' ')) AS media_type,
       count(*) AS requests,
       count(*) FILTER (file_type = '0') AS standard_requests,
       count(*) FILTER (file_type = '1') AS infrequent_requests,
       count(*) FILTER (file_type NOT IN ('0', '1')) AS other_requests,
       count(*) FILTER (x_from_cdn <> '') / count(*) AS cdn_share,
       avg(fsize) FILTER (fsize > 0) AS mean_fsize
FROM download_requests
WHERE served
GROUP BY 1
