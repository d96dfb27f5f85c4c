-- uses: registered, nameserver_addresses
WITH times AS (
    SELECT msm_id, split_part(vp, '_', 1) AS probe, ts FROM measurement_data
    UNION ALL
    SELECT msm_id, prb_id::VARCHAR, "timestamp" FROM raw_results
), present AS (
    SELECT max(ts) FROM times SEMI JOIN registered USING (msm_id)
    GROUP BY floor(ts / 86400) ORDER BY count(DISTINCT probe) > 1 DESC, count(*) > 1 DESC, max(ts) DESC LIMIT 1
), heard AS (
    SELECT *,
           (SELECT max(t.ts) FROM times t WHERE t.msm_id = r.msm_id AND t.ts <= (FROM present) + 86400) AS last_result_ts,
           (FROM present) - 3 * CASE monitoring_goal
               WHEN 'pubdelay' THEN pub_interval WHEN 'propdelay' THEN record_ttl ELSE ttl_dnskey / 2 END AS recently
    FROM registered r
)
SELECT msm_id, zone_id, monitoring_goal, query_type, target, last_result_ts,
       CASE WHEN NOT running AND last_result_ts IS NOT NULL AND greatest(last_result_ts, ts) >= recently
                THEN 'still_delivering'
            WHEN NOT running THEN 'stopped'
            WHEN greatest(last_result_ts, ts) < recently THEN 'silent'
            WHEN monitoring_goal = 'pubdelay' AND NOT EXISTS (
                FROM nameserver_addresses a WHERE a.zone_id = m.zone_id AND a.address = m.target
            ) THEN 'unlisted_server'
            WHEN row_number() OVER (
                PARTITION BY zone_id, monitoring_goal, query_type, target, running ORDER BY ts, msm_id
            ) > 1 THEN 'duplicate'
            ELSE 'ok' END AS verdict
FROM heard m
