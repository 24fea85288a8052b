-- uses: measured_requests
WITH addresses AS (
    SELECT DISTINCT client, [try_cast(octet AS BIGINT) FOR octet IN split(client, '.')] AS octets
    FROM measured_requests
    WHERE regexp_full_match(client, '\d{1,3}(\.\d{1,3}){3}')
),
blocks AS (
    SELECT carrier, area, split_part(cidr, '/', 2)::INT AS prefix_length,
           list_reduce(split(split_part(cidr, '/', 1), '.')::BIGINT[], LAMBDA a, b: a * 256 + b) AS first_address
    FROM ip_networks
),
located AS (
    SELECT client, carrier, area
    FROM addresses
    JOIN blocks ON list_reduce(octets, LAMBDA a, b: a * 256 + b)
        BETWEEN first_address AND first_address + (1::BIGINT << (32 - prefix_length)) - 1
    WHERE list_max(octets) <= 255
    QUALIFY row_number() OVER (PARTITION BY client ORDER BY prefix_length DESC) = 1
)
SELECT coalesce(carrier, 'unknown') AS carrier, coalesce(area, 'unknown') AS area, count(*) AS requests,
       count(DISTINCT nullif(client, '')) AS clients, avg(speed) AS mean_speed
FROM measured_requests LEFT JOIN located USING (client)
GROUP BY 1, 2
