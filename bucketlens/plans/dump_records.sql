-- Every dump line with whether it is one printed download, and its printed values in order.
SELECT file_name, value,
       regexp_full_match(
           value,
           replace(
               replace(
                   '(?s)Row\(uid=TEXT, datetime=TEXT, timestamp=NUMBER, respcode=NUMBER, resptime=NUMBER, '
                       || 'method=TEXT, scheme=TEXT, host=TEXT, path=TEXT, content_type=TEXT, file_type=TEXT, '
                       || 'fsize=NUMBER, key=TEXT, user_agent=TEXT, x_forward_ip=TEXT, x_from_cdn=TEXT\)',
                   'TEXT', '(?:None|u?''(?:[^''\\]|\\.)*''|u?"(?:[^"\\]|\\.)*")'
               ),
               'NUMBER', '(?:None|-?\d+L?)'
           )
       ) AS accepted,
       [
           CASE WHEN printed = 'None' THEN NULL WHEN printed[1] IN ('''', '"') THEN printed[2:-2] ELSE printed END
           FOR printed IN regexp_extract_all(value, '(?s)=u?(None|-?\d+|''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")', 1)
       ] AS fields
FROM download_dump
