-- uses: usable_signed_answers
WITH merged AS (
    SELECT zone_id, ts, ttl_dnskey, flatten(list(keys)) AS keys, flatten(list(signatures)) AS signatures,
           row_number() OVER (PARTITION BY zone_id ORDER BY ts) AS place, max(ts) OVER (PARTITION BY zone_id) AS final_ts
    FROM usable_signed_answers WHERE monitoring_goal = 'pubdelay' AND query_type = 'dnskey' GROUP BY 1, 2, 3
), held AS (
    SELECT *, place - dense_rank() OVER (PARTITION BY zone_id, algorithm, text, flags ORDER BY ts) AS run
    FROM (SELECT *, unnest(keys, recursive := true) FROM merged) WHERE flags IN (257, 385)
), timers AS (
    SELECT zone_id, algorithm, text, min(ts) AS first_ts, max(ts) AS last_ts, max(ts) < max(final_ts) AS gone,
           min(ts) FILTER (flags = 257 AND (place = 1 OR ts - since >= greatest(30 * 86400, ttl_dnskey))) AS trusted_ts,
           min(ts) FILTER (flags = 385 AND name IN [s.name FOR s IN signatures IF s.is_current]) AS revoked_ts
    FROM (SELECT *, min(ts) OVER (PARTITION BY zone_id, algorithm, text, flags, run) AS since FROM held)
    GROUP BY 1, 2, 3
)
SELECT zone_id, algorithm, text AS public_key, first_ts, last_ts, trusted_ts, revoked_ts,
       CASE WHEN revoked_ts IS NULL AND trusted_ts IS NULL THEN if(gone, 'abandoned', 'pending')
            WHEN revoked_ts IS NULL THEN if(gone, 'missing', 'valid')
            WHEN NOT EXISTS (
                FROM held JOIN timers other USING (zone_id, algorithm, text)
                WHERE held.zone_id = own.zone_id AND held.ts = own.revoked_ts AND flags = 257
                  AND other.trusted_ts <= held.ts AND coalesce(other.revoked_ts > held.ts, true)
            ) THEN 'no_successor'
            WHEN gone AND last_ts - revoked_ts < 30 * 86400 THEN 'removed_early' ELSE 'revoked' END AS verdict
FROM timers own
