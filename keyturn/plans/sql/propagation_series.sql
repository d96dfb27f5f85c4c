-- uses: key_shares
SELECT zone_id, query_type, bucket, target,
       CASE key_class WHEN '256' THEN 'ZSK' WHEN '257' THEN 'KSK' ELSE 'DS' END AS role, key_tag, share_of_max,
       'IPv' || target || ': ' || key_tag AS label, 'propdelay_' || role AS chart,
       strftime(make_timestamp(bucket * 1000000), '%Y-%m-%d %H:%M') AS time_label
FROM key_shares
WHERE monitoring_goal = 'propdelay' AND probes > 0
