-- The restored downloads that count towards speed, with their speed.
-- uses: restore_row_text
SELECT uid, datetime, fsize / resptime AS speed
FROM restore_row_text
WHERE method = 'GET' AND respcode IN (200, 206) AND fsize > 100000 AND datetime IS NOT NULL AND resptime <> 0
