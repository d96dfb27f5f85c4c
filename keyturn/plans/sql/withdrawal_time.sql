-- uses: key_timeline, sightings
SELECT zone_id, key_class, key_tag, target, vp, max(ts) AS last_seen, count(DISTINCT ts) AS polls,
       max(ts - last_published) AS linger_s, bool_or(ts - last_published > width) AS overdue
FROM key_timeline JOIN sightings USING (zone_id, key_class, key_tag)
WHERE withdrawn AND monitoring_goal = 'propdelay' AND ts > last_published
GROUP BY ALL
