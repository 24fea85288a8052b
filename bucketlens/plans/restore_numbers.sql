-- uses: restore_row_text
SELECT timestamp, respcode, resptime, fsize FROM restore_row_text
