-- uses: key_timeline, vps_per_key, settings
SELECT zone_id, key_class, key_tag, target, min(elapsed) FILTER (2 * probes >= responders) AS half_s,
       min(elapsed) FILTER (10 * probes >= 9 * responders) AS most_s, min(elapsed) FILTER (probes = responders) AS all_s
FROM (
    SELECT *, bucket + if(query_type = 'ds', ttl_ds, ttl_dnskey) - first_published AS elapsed
    FROM key_timeline JOIN vps_per_key USING (zone_id, key_class, key_tag, query_type) JOIN settings USING (zone_id)
)
WHERE introduced AND monitoring_goal = 'propdelay' AND elapsed > 0
GROUP BY ALL
