-- uses: restore_row_text, saved_speeds
SELECT uid, 'requests' AS measure, count(*)::DOUBLE AS value FROM restore_row_text GROUP BY uid
UNION ALL
SELECT uid, 'mean_speed', avg(speed) FROM saved_speeds GROUP BY uid
