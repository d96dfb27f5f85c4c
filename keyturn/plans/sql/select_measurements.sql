-- uses: registered
SELECT zone_id, zone_name, msm_id, monitoring_goal, query_type, target, ts AS registered_ts, running,
       CASE monitoring_goal WHEN 'pubdelay' THEN pub_interval WHEN 'propdelay' THEN record_ttl
            ELSE ttl_dnskey / 2 END AS poll_s,
       (poll_s * if(monitoring_goal = 'trustchain', 4, 1))::BIGINT AS bucket_s
FROM registered
WHERE monitoring_goal IN ('pubdelay', 'propdelay', 'trustchain')
