-- Each account keeps taking over the lowest label at any of its addresses until none changes.
-- uses: upload_requests
WITH RECURSIVE addresses AS (
    SELECT DISTINCT uid, x_real_ip FROM upload_requests WHERE respcode = 200 AND uid <> '' AND x_real_ip <> ''
),
lowest (uid, group_uid) USING KEY (uid) AS (
    SELECT DISTINCT uid, uid FROM addresses
    UNION ALL
    SELECT neighbour.uid, min(changed.group_uid)
    FROM lowest AS changed
    JOIN addresses AS own ON own.uid = changed.uid
    JOIN addresses AS neighbour ON neighbour.x_real_ip = own.x_real_ip
    JOIN recurring.lowest AS known ON known.uid = neighbour.uid
    WHERE changed.group_uid < known.group_uid
    GROUP BY neighbour.uid
),
sizes AS (
    SELECT group_uid, count(DISTINCT uid) AS group_accounts, count(DISTINCT x_real_ip) AS group_addresses
    FROM lowest JOIN addresses USING (uid)
    GROUP BY group_uid
)
SELECT uid, group_uid, group_accounts, group_addresses FROM lowest JOIN sizes USING (group_uid)
