-- uses: sightings
WITH published AS (
    SELECT * FROM sightings WHERE monitoring_goal = 'pubdelay'
), anchors AS (
    SELECT zone_id, key_tag, min(ts) AS since, max(ts) AS until FROM published WHERE query_type = 'ds' GROUP BY ALL
), lives AS (
    SELECT zone_id, pub_interval, algorithm,
           MAP {1: 'RSAMD5', 3: 'DSA', 5: 'RSASHA1', 6: 'DSA-NSEC3-SHA1', 7: 'RSASHA1-NSEC3-SHA1', 8: 'RSASHA256',
                10: 'RSASHA512', 12: 'ECC-GOST', 13: 'ECDSAP256SHA256', 14: 'ECDSAP384SHA384', 15: 'ED25519',
                16: 'ED448'}[algorithm] AS mnemonic,
           count(DISTINCT key_tag) FILTER (flags = 256) AS zsks, count(DISTINCT key_tag) FILTER (flags = 257) AS ksks,
           min(ts) AS first_published, max(ts) AS last_published,
           min(since) AS first_anchored, max(until) AS last_anchored
    FROM published LEFT JOIN anchors USING (zone_id, key_tag)
    WHERE query_type = 'dnskey' AND algorithm IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (pub_interval),
       min(first_published) OVER (PARTITION BY zone_id) < first_published - pub_interval AS introduced,
       max(last_published) OVER (PARTITION BY zone_id) > last_published + pub_interval AS withdrawn
FROM lives
