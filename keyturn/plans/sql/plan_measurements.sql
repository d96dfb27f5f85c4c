-- uses: accepted_commands, settings, listed_addresses
WITH starts AS (
    SELECT * FROM accepted_commands JOIN settings USING (zone_id) WHERE task = 'start'
), orders AS (
    SELECT command_id, row_number() OVER (PARTITION BY command_id ORDER BY af, ns_id, place) - 1 AS pos,
           record_type AS query_type, address AS target, af, zone_name AS query_name, pub_interval AS seconds
    FROM starts JOIN listed_addresses USING (zone_id)
    WHERE goal = 'pubdelay' AND relationship = if(record_type = 'ds', 'parent', 'child')
    UNION ALL
    SELECT command_id, unnest([0, 1]), record_type, unnest(['4', '6']), unnest([4, 6]), zone_name,
           if(record_type = 'ds', ttl_ds, ttl_dnskey)
    FROM starts WHERE goal = 'propdelay'
    UNION ALL
    SELECT command_id, unnest([0, 1, 2, 3]), unnest(['valid', 'valid', 'bogus', 'bogus']),
           unnest(['4', '6', '4', '6']), unnest([4, 6, 4, 6]),
           unnest([valid_name, valid_name, bogus_name, bogus_name]), ttl_dnskey // 2
    FROM starts WHERE goal = 'trustchain'
)
SELECT command_id, pos::INT AS pos, zone_id, goal AS monitoring_goal, query_type, target, af, query_name,
       seconds::INT AS interval_s, (seconds - 20)::INT AS spread_s, coalesce(start_ts, issued_ts + 60) AS start_ts,
       stop_ts
FROM orders JOIN starts USING (command_id)
