-- uses: store, registered
-- The stored rows that analyses would use if no VP were excluded.
SELECT s.*, zone_id, ttl_dnskey, ttl_ds, pub_interval,
       if(monitoring_goal = 'trustchain', NULL, coalesce(flags::VARCHAR, 'DS')) AS key_class,
       CASE monitoring_goal WHEN 'pubdelay' THEN pub_interval WHEN 'propdelay' THEN record_ttl
            ELSE 2 * ttl_dnskey END AS width
FROM store s JOIN registered USING (msm_id, monitoring_goal, query_type, target)
WHERE monitoring_goal IN ('pubdelay', 'propdelay') AND query_type IN ('dnskey', 'ds') AND key_tag IS NOT NULL
   OR monitoring_goal = 'trustchain' AND query_type IN ('valid', 'bogus') AND target IN ('4', '6')
      AND return_code IS NOT NULL
