-- uses: key_counts
-- Every series of a report, of any class, in every bucket of that report.
SELECT view_id, zone_id, monitoring_goal, query_type, bucket, target, key_class, key_tag,
       coalesce(probes, 0) AS probes, coalesce(responders, 0) AS responders
FROM (SELECT DISTINCT view_id, zone_id, monitoring_goal, query_type, bucket FROM key_counts)
NATURAL JOIN (SELECT DISTINCT * EXCLUDE (bucket, probes, responders) FROM key_counts)
NATURAL LEFT JOIN (SELECT * EXCLUDE (responders) FROM key_counts)
NATURAL LEFT JOIN (SELECT DISTINCT * EXCLUDE (key_tag, probes) FROM key_counts)
