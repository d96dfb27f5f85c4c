-- uses: answers_on_new_keys
WITH per_vp AS (
    SELECT zone_id, key_class, key_tag, target, vp, min(elapsed) FILTER (has_key) AS delay
    FROM answers_on_new_keys WHERE monitoring_goal = 'propdelay' AND elapsed >= 0 GROUP BY ALL
), per_target AS (
    SELECT zone_id, key_class, key_tag, target, count(delay) AS picked_up, count(*) - count(delay) AS waiting,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM per_vp GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(picked_up + 1) // 2] AS median_s, delays[(9 * picked_up + 9) // 10] AS p90_s,
       delays[-1] AS max_s
FROM per_target
