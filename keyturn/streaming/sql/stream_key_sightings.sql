-- uses: sightings
SELECT zone_id, monitoring_goal, target, key_class, key_tag, min(ts) AS first_seen, max(ts) AS last_seen,
       first(vp ORDER BY ts, vp) AS first_vp
FROM sightings GROUP BY ALL
