-- uses: answers_on_new_keys
SELECT zone_id, key_class, key_tag, target, count(*) AS answers, count(*) FILTER (NOT has_key) AS lacking,
       min(elapsed) FILTER (has_key) AS lag_s,
       min(elapsed) FILTER (last_lacking IS NULL OR ts > last_lacking) AS settled_s
FROM (
    SELECT *, max(ts) FILTER (NOT has_key) OVER (PARTITION BY zone_id, key_class, key_tag, target) AS last_lacking
    FROM answers_on_new_keys
    WHERE monitoring_goal = 'pubdelay' AND ts BETWEEN first_published AND last_published
)
GROUP BY ALL
