-- uses: sightings
WITH served AS (
    SELECT DISTINCT zone_id, query_type, bucket, target, key_class, key_tag, true AS serves
    FROM sightings WHERE monitoring_goal = 'pubdelay'
)
SELECT zone_id, query_type, bucket, key_class, key_tag, count(serves) AS serving,
       list(target ORDER BY target) FILTER (serves IS NULL) AS lacking
FROM (SELECT DISTINCT zone_id, query_type, bucket, target FROM served)
NATURAL JOIN (SELECT DISTINCT zone_id, query_type, bucket, key_class, key_tag FROM served)
NATURAL LEFT JOIN served
GROUP BY ALL HAVING serving < count(*)
