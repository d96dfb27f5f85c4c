-- uses: bucketed_rows
SELECT DISTINCT view_id, zone_id, monitoring_goal, query_type, bucket, target, key_class, key_tag,
       count(DISTINCT vp) OVER (
           PARTITION BY view_id, zone_id, monitoring_goal, query_type, bucket, target, key_class, key_tag
       ) AS probes,
       count(DISTINCT vp) OVER (
           PARTITION BY view_id, zone_id, monitoring_goal, query_type, bucket, target, key_class
       ) AS responders
FROM bucketed_rows
WHERE monitoring_goal <> 'trustchain'
