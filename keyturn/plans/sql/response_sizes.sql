-- uses: responses, sound_messages, registered
SELECT zone_id, monitoring_goal, target, floor(r.ts / 3600)::BIGINT * 3600 AS hour_ts, count(*) AS responses,
       avg(size_bytes) AS mean_bytes, max(size_bytes) AS max_bytes, count(*) FILTER (size_bytes > 1232) AS oversized,
       count(*) FILTER (truncated) AS truncated
FROM (SELECT DISTINCT msm_id, prb_id, ts, dst_addr, abuf FROM responses) r
JOIN sound_messages USING (abuf) JOIN registered USING (msm_id)
WHERE query_type = 'dnskey'
GROUP BY ALL
