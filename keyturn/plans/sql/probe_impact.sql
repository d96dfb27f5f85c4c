-- uses: states
SELECT zone_id, bucket, count(*) AS probe_count, count(*) FILTER (all_bogus) AS cut_off,
       count(*) FILTER (some_bogus AND NOT all_bogus) AS degraded, count(*) FILTER (all_secure) AS validating,
       count(*) FILTER (NOT some_bogus AND NOT all_secure) AS unprotected
FROM (
    SELECT zone_id, bucket, split_part(vp, '_', 1), bool_and(state = 'bogus') AS all_bogus,
           bool_or(state = 'bogus') AS some_bogus, bool_and(state = 'secure') AS all_secure
    FROM states WHERE state <> 'inconsistent' GROUP BY ALL
)
GROUP BY ALL
