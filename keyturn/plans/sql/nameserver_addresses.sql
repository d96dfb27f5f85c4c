-- uses: listed_addresses
SELECT zone_id, address, af, ns_name, relationship, count(*) OVER (PARTITION BY zone_id, address) AS listings
FROM listed_addresses
QUALIFY row_number() OVER (PARTITION BY zone_id, address ORDER BY relationship DESC, ns_id DESC) = 1
