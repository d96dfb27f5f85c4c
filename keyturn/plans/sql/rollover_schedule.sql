-- uses: key_timeline, publication_lag, answers_on_new_keys, settings
WITH periods AS (
    SELECT zone_id, key_class, key_tag, first_published, last_published,
           if(bool_and(settled_s IS NOT NULL), max(settled_s), NULL) AS settled_s,
           if(query_type = 'ds', ttl_ds, ttl_dnskey) AS ttl_s
    FROM key_timeline JOIN publication_lag USING (zone_id, key_class, key_tag) JOIN settings USING (zone_id)
    GROUP BY ALL
)
SELECT p.zone_id, p.key_class, p.key_tag, p.first_published, settled_s, ttl_s,
       p.first_published + settled_s + ttl_s AS safe_ts, count(a.ts) AS answers,
       count(*) FILTER (NOT has_key) AS lacking, max(elapsed - settled_s - ttl_s) FILTER (NOT has_key) AS overrun_s
FROM periods p LEFT JOIN answers_on_new_keys a
    ON (a.zone_id, a.key_class, a.key_tag) = (p.zone_id, p.key_class, p.key_tag) AND a.monitoring_goal = 'propdelay'
   AND a.elapsed >= settled_s + ttl_s AND a.ts <= p.last_published
GROUP BY ALL
