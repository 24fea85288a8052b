-- Every raw upload with its parsed columns and the derived terms that other statements share.
WITH objects AS (
    SELECT *,
           [
               concat(regexp_extract(
                   header,
                   '(?s)"Token"\s*:\s*(\{(?:[^{}"]|"(?:[^"\\]|\\.)*(?:"|\\?$)'
                       || '|\{(?:[^{}"]|"(?:[^"\\]|\\.)*(?:"|\\?$))*\}?)*\}?)',
                   1
               ))
               FOR header IN [reqheader, respheader]
           ] AS tokens,
           tokens[1] AS request_token,
           tokens[2] AS response_token,
           concat(regexp_extract(
               respheader,
               '(?s)"rs-info"\s*:\s*(\{(?:[^{}"]|"(?:[^"\\]|\\.)*(?:"|\\?$)'
                   || '|\{(?:[^{}"]|"(?:[^"\\]|\\.)*(?:"|\\?$))*\}?)*\}?)',
               1
           )) AS rs_info
    FROM upload_log
),
members AS (
    SELECT *,
           [
               [
                   {'name': m.name, 'text': concat(m.quoted, m.bare)}
                   FOR m IN regexp_extract_all(
                       header,
                       '(?s)"((?:[^"\\]|\\.)*)"\s*:\s*(?:"((?:[^"\\]|\\.)*)"'
                           || '|([-+]?\d[\d.eE+-]*|true|false|null)\s*[,}])|"(?:[^"\\]|\\.)*"',
                       ['name', 'quoted', 'bare']
                   )
               ]
               FOR header IN [reqheader, request_token, response_token, rs_info]
           ] AS found,
           found[1] AS request,
           found[2] AS sent_token,
           found[3] AS answered_token,
           found[4] AS info
    FROM objects
),
fields AS (
    SELECT timestamp, respcode, resptime, method, path, reqheader, respheader, date, hour,
           request_token, response_token, rs_info,
           concat([m.text FOR m IN request IF m.name = 'Host'][1]) AS host,
           concat([m.text FOR m IN request IF m.name = 'User-Agent'][1]) AS user_agent,
           concat([m.text FOR m IN request IF m.name = 'X-Forwarded-For'][1]) AS x_forward_for,
           concat([m.text FOR m IN request IF m.name = 'X-Real-Ip'][1]) AS x_real_ip,
           concat([m.text FOR m IN sent_token IF m.name = 'uid'][1]) AS request_uid,
           concat([m.text FOR m IN sent_token IF m.name = 'utype'][1]) AS utype,
           concat([m.text FOR m IN answered_token IF m.name = 'uid'][1]) AS response_uid,
           concat([m.text FOR m IN info IF m.name = 'bucket'][1]) AS bucket,
           concat([m.text FOR m IN info IF m.name = 'key'][1]) AS key,
           concat([m.text FOR m IN info IF m.name = 'fsize'][1]) AS fsize,
           concat([m.text FOR m IN info IF m.name = 'hash'][1]) AS hash
    FROM members
)
SELECT *,
       CASE WHEN path = '/' THEN response_uid ELSE request_uid END AS uid,
       CASE WHEN regexp_matches(timestamp, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
            THEN epoch(try_strptime(replace(left(timestamp, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S'))::BIGINT
       END AS seconds,
       make_timestamp(seconds * 1000000)::DATE AS day,
       coalesce(respcode = 200 AND bucket <> '' AND key <> '', false) AS is_write
FROM fields
