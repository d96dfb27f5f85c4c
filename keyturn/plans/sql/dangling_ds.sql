-- uses: sightings
WITH tags AS (
    SELECT zone_id, query_type, bucket, key_tag, max(ts) AS last_ts
    FROM sightings WHERE monitoring_goal = 'pubdelay' GROUP BY ALL
), dnskeys AS (
    SELECT zone_id, bucket, list(key_tag) AS tags FROM tags WHERE query_type = 'dnskey' GROUP BY ALL
)
SELECT *, coalesce(bool_or(matched) OVER (PARTITION BY zone_id, bucket), false) AS anchored
FROM (
    SELECT d.zone_id, d.bucket, key_tag, last_ts, k.bucket AS dnskey_bucket, list_contains(k.tags, key_tag) AS matched
    FROM (FROM tags WHERE query_type = 'ds') d ASOF LEFT JOIN dnskeys k ON d.zone_id = k.zone_id AND last_ts >= k.bucket
)
