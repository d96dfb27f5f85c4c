-- uses: inventory, sightings
SELECT zone_id, key_class, key_tag,
       CASE WHEN count(vp) = 0 THEN 'unseen' WHEN count(key_id) = 0 THEN 'unknown' ELSE 'seen' END AS status,
       count(key_id) AS inventory_rows, count(DISTINCT vp) AS vps, max(ts) AS last_seen
FROM (
    SELECT zone_id, flags::VARCHAR AS key_class, key_tag, key_id FROM inventory WHERE key_tag IS NOT NULL
    UNION ALL BY NAME
    SELECT zone_id, key_class, key_tag, vp, ts FROM sightings WHERE query_type = 'dnskey'
)
GROUP BY ALL
