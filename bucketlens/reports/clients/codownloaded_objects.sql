-- uses: download_requests
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY uid, key) AS clients,
           count(DISTINCT client) OVER (PARTITION BY uid) AS account_clients
    FROM (
        SELECT DISTINCT uid, key, client FROM download_requests WHERE served AND uid <> '' AND key <> '' AND has_client
    )
)
SELECT a.uid, a.key AS key_a, b.key AS key_b, count(*) AS shared_clients,
       a.clients AS clients_a, b.clients AS clients_b,
       count(*) * a.account_clients / (a.clients * b.clients) AS lift
FROM audiences AS a JOIN audiences AS b ON a.uid = b.uid AND a.client = b.client AND a.key < b.key
GROUP BY a.uid, a.key, b.key, a.clients, b.clients, a.account_clients
HAVING count(*) >= 3
