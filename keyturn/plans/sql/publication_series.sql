-- uses: key_shares, nameserver_addresses
SELECT k.zone_id, query_type, bucket, target,
       CASE key_class WHEN '256' THEN 'ZSK' WHEN '257' THEN 'KSK' ELSE 'DS' END AS role, key_tag, share_of_max,
       coalesce(n.ns_name, target) AS ns_name,
       coalesce(n.ns_name, target) || ' (' || target || '): ' || key_tag AS label,
       'pubdelay_' || role || '_' || replace(coalesce(n.ns_name, target), '.', '_') || '_' || target AS chart,
       strftime(make_timestamp(bucket * 1000000), '%Y-%m-%d %H:%M') AS time_label
FROM key_shares k LEFT JOIN nameserver_addresses n ON n.zone_id = k.zone_id AND address = target
WHERE monitoring_goal = 'pubdelay' AND probes > 0
