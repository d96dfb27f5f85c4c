-- uses: bucketed_rows
SELECT *, CASE concat(sign(valid_noerror), sign(valid_servfail), sign(bogus_noerror), sign(bogus_servfail))
               WHEN '1001' THEN 'secure' WHEN '1010' THEN 'insecure' WHEN '0101' THEN 'bogus'
               ELSE 'inconsistent' END AS state
FROM (
    SELECT view_id, width, zone_id, bucket, target, vp,
           count(*) FILTER (query_type = 'valid' AND return_code = 'NOERROR') AS valid_noerror,
           count(*) FILTER (query_type = 'valid' AND return_code = 'SERVFAIL') AS valid_servfail,
           count(*) FILTER (query_type = 'bogus' AND return_code = 'NOERROR') AS bogus_noerror,
           count(*) FILTER (query_type = 'bogus' AND return_code = 'SERVFAIL') AS bogus_servfail
    FROM bucketed_rows WHERE monitoring_goal = 'trustchain' GROUP BY ALL
)
