-- uses: key_shares
WITH classes AS (
    SELECT zone_id, monitoring_goal, query_type, bucket, target, key_class,
           string_agg('"' || key_tag || '":{"probes":' || probes || ',"share":' || coalesce(share::VARCHAR, 'null')
                      || '}', ',' ORDER BY key_tag) AS members
    FROM key_shares GROUP BY ALL
), targets AS (
    SELECT zone_id, monitoring_goal, query_type, bucket, target,
           string_agg('"' || key_class || '":{' || members || '}', ',' ORDER BY key_class) AS members
    FROM classes GROUP BY ALL
)
SELECT zone_id, monitoring_goal, query_type, bucket,
       '{"' || bucket || '":{'
           || string_agg(to_json(target) || ':{' || members || '}', ',' ORDER BY target) || '}}' AS doc
FROM targets GROUP BY zone_id, monitoring_goal, query_type, bucket
