-- uses: answers_on_new_keys
SELECT zone_id, key_class, key_tag, monitoring_goal, target, vp, count(*) AS regressions, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM (
    SELECT * FROM answers_on_new_keys
    WHERE NOT withdrawn
    QUALIFY NOT has_key
        AND lag(has_key) OVER (PARTITION BY zone_id, key_class, key_tag, monitoring_goal, target, vp ORDER BY ts)
)
GROUP BY ALL
