-- uses: key_timeline, settings
WITH keys AS (
    SELECT k.*, if(k.key_class = '385', '257', k.key_class) AS kind,
           ksk.first_published AS ksk_first, ksk.last_published AS ksk_last, ksk.introduced AS ksk_introduced
    FROM key_timeline k LEFT JOIN key_timeline ksk
        ON k.key_class = 'DS' AND ksk.key_class = '257' AND ksk.zone_id = k.zone_id AND ksk.key_tag = k.key_tag
)
SELECT old.zone_id, old.key_class, old.key_tag, old.last_published, new.key_tag AS successor_tag,
       greatest(old.last_published - new.first_published, old.ksk_last - new.ksk_first) AS overlap_s,
       if(old.query_type = 'ds', ttl_ds, ttl_dnskey) AS ttl_s,
       CASE WHEN overlap_s IS NULL THEN 'no_successor' WHEN overlap_s >= ttl_s THEN 'safe'
            WHEN new.introduced AND new.ksk_introduced IS NOT FALSE THEN 'hasty' ELSE 'unknown' END AS verdict
FROM keys old JOIN settings USING (zone_id)
LEFT JOIN keys new
    ON new.zone_id = old.zone_id AND new.kind = old.kind
   AND new.last_published > old.last_published AND new.first_published <= old.last_published + 2 * pub_interval
WHERE old.withdrawn
QUALIFY row_number() OVER (
    PARTITION BY old.zone_id, old.key_class, old.key_tag ORDER BY overlap_s DESC, new.key_tag DESC
) = 1
