-- uses: answers_on_new_keys, states
WITH coverage AS (
    SELECT zone_id, key_class, key_tag, monitoring_goal, target,
           count(DISTINCT vp) FILTER (has_key) / count(DISTINCT vp) * 100 AS share
    FROM (
        SELECT * FROM answers_on_new_keys WHERE NOT withdrawn
        QUALIFY bucket = max(bucket) OVER (PARTITION BY zone_id, query_type, monitoring_goal, target)
    )
    GROUP BY ALL
), failing AS (
    SELECT zone_id, count(*) FILTER (state = 'bogus') / count(*) * 100 AS bogus_share
    FROM (SELECT * FROM states WHERE state <> 'inconsistent' QUALIFY bucket = max(bucket) OVER (PARTITION BY zone_id))
    GROUP BY ALL
)
SELECT zone_id, key_class, key_tag, min(share) FILTER (monitoring_goal = 'pubdelay') AS server_share,
       min(share) FILTER (monitoring_goal = 'propdelay') AS resolver_share, bogus_share,
       coalesce(server_share = 100 AND resolver_share = 100, false) AS ready
FROM coverage LEFT JOIN failing USING (zone_id)
GROUP BY zone_id, key_class, key_tag, bogus_share
