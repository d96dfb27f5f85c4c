-- uses: states
SELECT zone_id,
       row_number() OVER (PARTITION BY zone_id ORDER BY failing_vps DESC, bogus_rows DESC, address)::INT AS place,
       address, vps, failing_vps, bogus_rows
FROM (
    SELECT zone_id, regexp_extract(vp, '(?s)_(.*)', 1) AS address, count(DISTINCT vp) AS vps,
           count(DISTINCT vp) FILTER (state = 'bogus') AS failing_vps, count(*) FILTER (state = 'bogus') AS bogus_rows
    FROM states GROUP BY ALL
)
WHERE failing_vps > 0 AND address <> '::1' AND NOT list_bool_or([
    starts_with(address, prefix)
    FOR prefix IN ['10.', '127.', '192.168.', 'fc', 'fd', 'fe80:'] || ['172.' || n || '.' FOR n IN range(16, 32)]
])
QUALIFY place <= 5
