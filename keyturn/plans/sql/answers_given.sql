-- uses: sightings
-- What one VP saw at one time.
SELECT zone_id, monitoring_goal, query_type, target, vp, ts, bucket, width, ttl_ds,
       list_sort(list(DISTINCT key_name)) AS key_set, list_sort(list(DISTINCT key_tag)) AS tags
FROM sightings GROUP BY ALL
