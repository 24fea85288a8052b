-- Every raw download with its parsed columns and the derived terms that other statements share.
-- The member pattern also consumes every other string, so text inside a value is never taken for a name.
WITH objects AS (
    SELECT *,
           regexp_extract(
               respheader,
               '(?s)"Token"\s*:\s*(\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}?)*\}?)',
               1
           ) AS token_text
    FROM download_log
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
               FOR header IN [reqheader, respheader, token_text]
           ] AS found,
           found[1] AS request,
           found[2] AS response,
           found[3] AS token
    FROM objects
),
fields AS (
    SELECT timestamp AS datetime, respcode, resptime, method, path, reqheader, respheader, date, hour,
           concat([m.text FOR m IN request IF m.name = 'X-Scheme'][1]) AS scheme,
           concat([m.text FOR m IN request IF m.name = 'Host'][1]) AS host,
           concat([m.text FOR m IN request IF m.name = 'User-Agent'][1]) AS user_agent,
           concat([m.text FOR m IN request IF m.name = 'X-Forwarded-For'][1]) AS x_forward_ip,
           concat([m.text FOR m IN request IF m.name = 'X-From-Cdn'][1]) AS x_from_cdn,
           concat([m.text FOR m IN request IF m.name = 'Referer'][1]) AS referer,
           concat([m.text FOR m IN request IF m.name = 'Range'][1]) AS byte_range,
           concat([m.text FOR m IN response IF m.name = 'Content-Type'][1]) AS content_type,
           concat([m.text FOR m IN response IF m.name = 'FileType'][1]) AS file_type,
           concat([m.text FOR m IN response IF m.name = 'Key'][1]) AS key,
           concat([m.text FOR m IN response IF m.name = 'Fsize'][1]) AS fsize_text,
           concat([m.text FOR m IN response IF m.name = 'Content-Length'][1]) AS content_length,
           concat([m.text FOR m IN response IF m.name = 'Content-Range'][1]) AS content_range,
           concat([m.text FOR m IN response IF m.name = 'Etag'][1]) AS etag,
           concat([m.text FOR m IN response IF m.name = 'X-Request-Id'][1]) AS request_id,
           concat([m.text FOR m IN response IF m.name = 'utype'][1]) AS utype,
           concat([m.text FOR m IN token IF m.name = 'uid'][1]) AS uid
    FROM members
)
SELECT *,
       CASE WHEN regexp_matches(datetime, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
            THEN epoch(try_strptime(replace(datetime[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S'))::BIGINT
       END AS seconds,
       CASE WHEN datetime IS NULL THEN 0 ELSE seconds END AS timestamp,
       make_timestamp(seconds * 1000000)::DATE AS day,
       CASE WHEN fsize_text = '' THEN 0
            WHEN regexp_full_match(fsize_text, ' *[-+]?\d+ *') THEN try_cast(fsize_text AS BIGINT)
       END AS fsize,
       CASE WHEN regexp_full_match(content_length, ' *\+?\d+ *')
            THEN coalesce(try_cast(content_length AS BIGINT), 0) ELSE 0
       END AS sent_bytes,
       trim(split_part(x_forward_ip, ',', 1), ' ') AS client,
       client NOT IN ('', 'unknown') AS has_client,
       lower(split_part(host, ':', 1)) AS domain,
       coalesce(method = 'GET' AND respcode IN (200, 206), false) AS served
FROM fields
