-- uses: decode_answers, registered
SELECT zone_id, query_type, dst_addr, count(*) AS readings, max(ttl) AS max_ttl, record_ttl::INT AS configured_ttl,
       count(*) FILTER (ttl > record_ttl) AS stretched
FROM (
    SELECT zone_id, query_type, record_ttl, msm_id, prb_id, a.ts, dst_addr, max(ttl) AS ttl
    FROM decode_answers a JOIN registered USING (msm_id)
    WHERE dst_addr IS NOT NULL AND monitoring_goal = 'propdelay' AND owner = zone_name
      AND (query_type = 'dnskey' AND rr_type = 48 OR query_type = 'ds' AND rr_type = 43)
    GROUP BY ALL
)
GROUP BY zone_id, query_type, dst_addr, record_ttl
