-- uses: download_requests
WITH printed AS (
    SELECT date,
           coalesce(COLUMNS(['timestamp', 'respcode', 'resptime', 'fsize'])::VARCHAR, 'None'),
           coalesce(
               'u''' || replace(replace(replace(replace(
                   COLUMNS(['uid', 'datetime', 'method', 'scheme', 'host', 'path', 'content_type', 'file_type',
                            'key', 'user_agent', 'x_forward_ip', 'x_from_cdn']),
                   '\', '\\'), '''', '\'''), chr(10), '\n'), chr(13), '\r') || '''',
               'None'
           )
    FROM download_requests
)
SELECT date,
       printf(
           'Row(uid=%s, datetime=%s, timestamp=%s, respcode=%s, resptime=%s, method=%s, scheme=%s, host=%s, '
               || 'path=%s, content_type=%s, file_type=%s, fsize=%s, key=%s, user_agent=%s, x_forward_ip=%s, '
               || 'x_from_cdn=%s)',
           uid, datetime, timestamp, respcode, resptime, method, scheme, host, path, content_type, file_type,
           fsize, key, user_agent, x_forward_ip, x_from_cdn
       ) AS value
FROM printed
