-- uses: filled_counts
SELECT zone_id, monitoring_goal, query_type, bucket,
       list(target || '/' || key_class || '/' || key_tag ORDER BY target, key_class, key_tag) AS series,
       list(probes ORDER BY target, key_class, key_tag) AS probes,
       list(responders ORDER BY target, key_class, key_tag) AS responders
FROM filled_counts GROUP BY ALL
