-- uses: answers_given
SELECT zone_id, query_type, target, vp, ts, key_set
FROM answers_given
WHERE monitoring_goal = 'propdelay'
QUALIFY ts = max(ts) OVER (PARTITION BY zone_id, query_type, target, vp)
