-- uses: download_requests
WITH entries AS (
    SELECT request, client, has_client, respcode, trim(unnest(chain), ' ') AS relay,
           generate_subscripts(chain, 1) - 1 AS hop
    FROM (SELECT *, row_number() OVER () AS request, split(x_forward_ip, ',') AS chain FROM download_requests)
),
passages AS (
    SELECT request, client, has_client, respcode, relay, count(*) AS times, min(hop) AS low, max(hop) AS high
    FROM entries
    WHERE hop > 0 AND relay <> ''
    GROUP BY ALL
)
SELECT relay, count(*) AS requests, count(DISTINCT client) FILTER (has_client) AS clients,
       count(*) FILTER (respcode >= 500) AS server_errors, count(*) FILTER (times > 1) AS looped_requests,
       min(low)::INT AS min_hop, max(high)::INT AS max_hop
FROM passages
GROUP BY relay
