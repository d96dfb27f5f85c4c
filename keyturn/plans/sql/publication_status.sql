-- uses: key_shares, nameserver_addresses, store=enlarged_store
SELECT k.* EXCLUDE (view_id, monitoring_goal), coalesce(ns_name, target) AS ns_name
FROM key_shares k LEFT JOIN nameserver_addresses n ON n.zone_id = k.zone_id AND address = target
WHERE monitoring_goal = 'pubdelay'
