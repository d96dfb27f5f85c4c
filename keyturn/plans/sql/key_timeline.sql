-- uses: sightings
WITH lives AS (
    SELECT zone_id, key_class, key_tag, query_type,
           min(ts) FILTER (monitoring_goal = 'pubdelay') AS first_published,
           max(ts) FILTER (monitoring_goal = 'pubdelay') AS last_published,
           min(ts) FILTER (monitoring_goal = 'propdelay') AS first_resolved,
           max(ts) FILTER (monitoring_goal = 'propdelay') AS last_resolved,
           count(DISTINCT target) FILTER (monitoring_goal = 'pubdelay') AS servers
    FROM sightings GROUP BY ALL
), polls AS (
    SELECT DISTINCT zone_id, query_type, pub_interval, ts FROM sightings WHERE monitoring_goal = 'pubdelay'
)
SELECT lives.*, count(*) FILTER (ts < first_published - pub_interval) > 0 AS introduced,
       count(*) FILTER (ts > last_published + pub_interval) > 0 AS withdrawn
FROM lives LEFT JOIN polls USING (zone_id, query_type)
GROUP BY ALL
