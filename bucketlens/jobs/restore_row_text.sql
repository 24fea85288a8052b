-- uses: dump_records
SELECT fields[1] AS uid, fields[2] AS datetime, try_cast(fields[3] AS BIGINT) AS timestamp,
       try_cast(fields[4] AS BIGINT) AS respcode, try_cast(fields[5] AS BIGINT) AS resptime,
       fields[6] AS method, fields[7] AS scheme, fields[8] AS host, fields[9] AS path,
       fields[10] AS content_type, fields[11] AS file_type, try_cast(fields[12] AS BIGINT) AS fsize,
       fields[13] AS key, fields[14] AS user_agent, fields[15] AS x_forward_ip, fields[16] AS x_from_cdn
FROM dump_records
WHERE accepted
