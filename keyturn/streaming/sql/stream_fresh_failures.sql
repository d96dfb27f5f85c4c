-- uses: accepted_rows
SELECT zone_id, target, vp, bad.ts, max(good.ts) AS last_good_ts
FROM accepted_rows bad JOIN accepted_rows good USING (zone_id, target, vp, query_type)
WHERE query_type = 'valid' AND bad.return_code = 'SERVFAIL' AND good.return_code = 'NOERROR'
  AND bad.ts - good.ts BETWEEN 1 AND bad.ttl_dnskey
GROUP BY ALL
