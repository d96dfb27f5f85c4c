-- uses: answers_given
SELECT k.zone_id, k.target, k.vp, k.ts, d.ts AS ds_ts, k.tags AS dnskey_tags, d.tags AS ds_tags
FROM (FROM answers_given WHERE monitoring_goal = 'propdelay' AND query_type = 'dnskey') k
ASOF JOIN (FROM answers_given WHERE monitoring_goal = 'propdelay' AND query_type = 'ds') d
    ON k.zone_id = d.zone_id AND k.target = d.target AND k.vp = d.vp AND k.ts >= d.ts
WHERE k.ts - d.ts <= k.ttl_ds AND NOT list_has_any(k.tags, d.tags)
