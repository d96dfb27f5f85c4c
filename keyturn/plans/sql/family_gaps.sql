-- uses: states
WITH families AS (
    SELECT zone_id, bucket, split_part(vp, '_', 1) AS probe, target, bool_and(state = 'bogus') AS fails
    FROM states WHERE state <> 'inconsistent' GROUP BY ALL
)
SELECT zone_id, bucket, count(*) AS dual_stack_probes,
       count(*) FILTER (four.fails AND NOT six.fails) AS ipv4_fails,
       count(*) FILTER (six.fails AND NOT four.fails) AS ipv6_fails,
       count(*) FILTER (four.fails AND six.fails) AS both_fail
FROM families four JOIN families six USING (zone_id, bucket, probe)
WHERE four.target = '4' AND six.target = '6'
GROUP BY ALL
